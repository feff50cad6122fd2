"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from matchlog.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_owned_folders: dict[tuple[str, str], TemporaryFolder] = {}
_owned_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _get_app_temp_dir(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    checkpoint_dir = _get_checkpoint_dir(spark)
    if (app_id, checkpoint_dir) not in _owned_folders:
        _owned_folders[app_id, checkpoint_dir] = TemporaryFolder(spark, checkpoint_dir)
    return _owned_folders[app_id, checkpoint_dir]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in this application's own folder under ``spark.checkpoint.dir``.

    That folder is removed when the application ends. Only a local session may leave the
    setting unset; it then works in the system's temporary folder.
    """
    return _get_app_temp_dir(spark).new_path(label)


def materialize(
    rows: DataFrame,
    label: str,
    replaces: DataFrame | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics
    for choosing between a broadcast and a shuffle. Iterative callers pass their previous state
    as ``replaces``; if this function wrote that table, its files are deleted after the write.
    ``codec`` overrides the session's Parquet compression codec.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, compression=codec)
    release(replaces)
    table = spark.read.schema(rows.schema).parquet(path)
    _owned_tables[table] = path
    return table


def release(*tables: DataFrame | None) -> None:
    """Delete the files of tables written by ``materialize``. Other arguments are ignored."""
    for table in tables:
        if table in _owned_tables:
            _get_app_temp_dir(table.sparkSession).release(_owned_tables.pop(table))


def materialize_with_metrics(
    rows: DataFrame, label: str, replaces: DataFrame | None = None, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the table with a dict of the named aggregates."""
    table = materialize(rows, label, replaces)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return table, table.agg(*agg_exprs).first().asDict()
