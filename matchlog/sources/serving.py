"""Keyed serving tables for dashboards: events, per-run hero statistics and published statistics.

All jobs share the event table and the hero table. Each row records its last ``writer`` and that
writer's ``version``. An upsert always replaces a row from another writer. For the same writer the
highest version is kept, so replays and late batches are safe.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    min_by,
    timestamp_micros,
    unix_micros,
    uuid,
)
from pyspark.sql.types import ArrayType, StructType

from matchlog.functions.game import spelled
from matchlog.operators.conform import conform_to_schema
from matchlog.operators.latest import filter_not_null
from matchlog.schemas import (
    EVENT,
    EVENT_KEY,
    HERO_RUN_STATS,
    TIMESTAMP,
    LONG,
    STRING,
    struct,
)
from matchlog.session import run_concurrently
from matchlog.sources.outputs import Sink
from matchlog.sources.tables import (
    BatchId,
    KeyedTable,
    TableLayout,
    Table,
    id_range_partition_sql,
)

logger = logging.getLogger(__name__)

_PROVENANCE = struct(doc_id=STRING, writer=STRING, version=ArrayType(LONG))
EVENTS_LAYOUT = TableLayout(
    struct(_PROVENANCE, EVENT),
    id_range_partition_sql("match_id"),
    EVENT_KEY,
    ["version"],
)
HERO_STATS_LAYOUT = TableLayout(
    struct(_PROVENANCE, HERO_RUN_STATS), keys=["doc_id"], order=["version"]
)


def add_document_ids(df: DataFrame) -> DataFrame:
    """Add ``doc_id``: ``MATCH_SLOT`` for events and ``hero_ID`` for hero statistics.

    The format depends on which columns exist, not on their values. Other rows have no natural key
    and get a random UUID, so they never overwrite each other.
    """
    if set(EVENT_KEY) <= set(df.columns):
        doc_id = concat_ws("_", *map(spelled, EVENT_KEY))
    elif "hero_id" in df.columns:
        doc_id = concat(lit("hero_"), spelled("hero_id"))
    else:
        doc_id = uuid()
    return df.withColumn("doc_id", doc_id)


def expand_version_columns(df: DataFrame, order_schema: StructType) -> DataFrame:
    """Unpack the stored ``version`` array into the writer's original ordering columns."""
    columns = {}
    for index, field in enumerate(order_schema):
        value = get("version", index)
        dtype = field.dataType
        columns[field.name] = (
            timestamp_micros(value) if dtype == TIMESTAMP else value.cast(dtype)
        )
    return df.withColumns(columns)


def _upsert(
    df: DataFrame,
    table: KeyedTable,
    order_by: Sequence[str],
    writer: str,
    batch_id: BatchId | None = None,
    force: bool = False,
) -> KeyedTable:
    version_parts = [
        (
            unix_micros(name)
            if df.schema[name].dataType == TIMESTAMP
            else col(name).cast(LONG)
        )
        for name in order_by
    ]
    valid_df, invalid_df = conform_to_schema(
        df, table.layout.schema[len(_PROVENANCE) :]
    )
    num_rejected = 0 if invalid_df is None else invalid_df.count()
    if num_rejected:
        logger.warning(
            "%s: %d rows do not fit the types of %s", writer, num_rejected, table.path
        )
    updates = add_document_ids(valid_df).withColumns(
        {"writer": lit(writer), "version": array(*version_parts)}
    )
    table.upsert(
        updates, batch_id, (col("writer") != writer) | force, rejected_rows=num_rejected
    )
    return table


def upsert_events(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] = ("event_id",),
    writer: str = "history",
    batch_id: BatchId | None = None,
) -> KeyedTable:
    """Upsert full event rows into the table at ``path``, creating it if missing.

    The integer or timestamp ``order_by`` columns form the version. Rows that do not conform to the
    table's schema are counted in its progress metadata as ``rejected_rows``.
    """
    return _upsert(
        df, KeyedTable(df.sparkSession, path, EVENTS_LAYOUT), order_by, writer, batch_id
    )


def upsert_hero_stats(
    stats: DataFrame,
    path: str,
    order_by: Sequence[str] = ("run_id", "place"),
    writer: str = "history",
    force: bool = False,
) -> KeyedTable:
    """Upsert hero statistics into the table at ``path``; ``force`` also overwrites newer versions.

    Values are replaced rather than accumulated, and heroes missing from ``stats`` are unchanged.
    """
    table = KeyedTable(stats.sparkSession, path, HERO_STATS_LAYOUT)
    return _upsert(stats, table, order_by, writer, force=force)


def publish_stats(stats: DataFrame, sink: Sink) -> tuple[DataFrame, int]:
    """Overwrite ``sink`` with hero or player statistics; return its rows and the rejected count.

    Rows with a null id are rejected. The rest are deduplicated by id, keeping the row with the most
    games and breaking ties by ascending name. ``superseded`` counts the duplicates dropped.
    """
    if "hero_id" in stats.columns:
        key, name_column, games_column = "hero_id", "hero_name", "total_picks"
    else:
        key, name_column, games_column = "account_id", "player_name", "games_played"
    sort_key = F.struct(-col(games_column), col(name_column).isNull(), name_column)
    deduplicated_df = (
        filter_not_null(stats, key)
        .groupBy(key)
        .agg(
            min_by(F.struct(*stats.columns), sort_key).alias("best"),
            count("*").alias("n"),
        )
        .selectExpr("best.*", "n - 1 AS superseded")
    )
    _, num_rejected = run_concurrently(
        stats.sparkSession,
        lambda: sink.replace(deduplicated_df, key),
        stats.filter(col(key).isNull()).count,
    )
    logger.info(
        "published as %s; rejected %d rows without %s", sink.format, num_rejected, key
    )
    return sink.read(stats.sparkSession, deduplicated_df.schema), num_rejected


def delete_where(table: Table, predicate: Column) -> int:
    """Delete the rows matching ``predicate`` and return the number deleted.

    Rows where the predicate is null are kept. Only partitions with matching rows are rewritten.
    """
    affected = table.partition_counts(table.read().filter(predicate))
    if affected:
        table.overwrite(
            table.read(affected).filter(~predicate.eqNullSafe(True)), affected
        )
    return sum(affected.values())


def count_table_rows(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``, using 0 for missing tables."""

    def count_rows(name: str, path: str) -> DataFrame:
        try:
            df = Table(spark, path).read()
        except FileNotFoundError:
            df = spark.range(0)
        return df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))

    return reduce(
        DataFrame.unionByName, [count_rows(name, path) for name, path in paths.items()]
    )
