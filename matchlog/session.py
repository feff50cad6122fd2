"""Helpers to create the Spark session for the library's entry points and submit work to it."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let later batches and restarted streams reuse generated code instead of compiling it again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows wide plans down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_OVERRIDE_LOCK = Lock()


def build_session(
    app_name: str = "matchlog",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` provides it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle.

    Returns results in input order. If an action fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings. Holds a lock until exit, so keep the block short."""
    with _OVERRIDE_LOCK:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)
