"""Jobs that load, repair or compact stored tables. Each table is updated atomically."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from matchlog.functions.game import NO_HERO
from matchlog.operators.conform import ACCEPTED, MALFORMED, REJECTED, conform_events
from matchlog.operators.flatten import FETCH_ORDER_SCHEMA, flatten_fetches
from matchlog.operators.latest import latest, filter_not_null
from matchlog.operators.sieve import split_by_bloom_filter
from matchlog.plans.stores import Stores
from matchlog.schemas import (
    EVENT_COLUMNS,
    EVENT_KEY,
    TIMESTAMP,
    INT,
    LOG_ORDER,
    LONG,
    struct,
)
from matchlog.sources.event_log import with_events
from matchlog.sources.outputs import write_table
from matchlog.sources.scratch import materialize, materialize_with_metrics
from matchlog.sources.serving import (
    delete_where,
    add_document_ids,
    upsert_events,
    upsert_hero_stats,
)
from matchlog.sources.snapshots import explode_snapshots
from matchlog.sources.tables import KeyedTable, Table

logger = logging.getLogger(__name__)

SNAPSHOT_ORDER_SCHEMA = struct(saved_at=TIMESTAMP, snapshot_id=LONG, position=INT)

_LOG_POSITION = ["log_partition", "log_offset"]


def _materialize_verdicts(
    df: DataFrame, *verdicts: str
) -> tuple[DataFrame, dict[str, int]]:
    counts = {verdict: count_if(col("verdict") == verdict) for verdict in verdicts}
    return materialize_with_metrics(df, "verdicts", **counts)


def load_conformed(log: DataFrame, root: str) -> tuple[DataFrame, dict[str, int]]:
    """Upsert the log's valid events into the keyed event table.

    Returns every record with its ``verdict``, and the accepted, rejected and malformed counts.
    """
    validated, counts = _materialize_verdicts(
        conform_events(log), ACCEPTED, REJECTED, MALFORMED
    )
    accepted = validated.filter(col("verdict") == ACCEPTED)
    upsert_events(accepted, Stores(root).events, LOG_ORDER, "conform")
    logger.info("conformed events: %s", counts)
    return validated, counts


def restore_hero_stats(
    snapshots: DataFrame, root: str
) -> tuple[KeyedTable, dict[str, int]]:
    """Restore each hero's most recently saved statistics from snapshots into the keyed hero table.

    Restored rows overwrite live rows even if they are older. Returns the table, and counts of
    accepted and rejected elements, unreadable snapshots and rows stored after the restore.
    """
    validated, counts = _materialize_verdicts(
        explode_snapshots(snapshots), ACCEPTED, REJECTED, "unreadable"
    )
    accepted = validated.filter(col("verdict") == ACCEPTED)
    table = upsert_hero_stats(
        accepted,
        Stores(root).hero_stats,
        SNAPSHOT_ORDER_SCHEMA.names,
        "restore",
        force=True,
    )
    counts["stored"] = table.read().count()
    logger.info("restored hero statistics: %s", counts)
    return table, counts


def purge_unpicked(tables: Mapping[str, Table]) -> DataFrame:
    """Delete the rows of players who picked no hero, and return row counts for each table.

    ``remaining_picks`` counts events in an event table and sums the picks in a hero table.
    """

    def purge_table(name: str, table: Table) -> DataFrame:
        deleted_count = lit(delete_where(table, col("hero_id") == NO_HERO)).cast("long")
        picks = (
            col("total_picks") if "total_picks" in table.layout.schema.names else lit(1)
        )
        return table.read().agg(
            lit(name).alias("table_name"),
            (count("*") + deleted_count).alias("rows_before"),
            deleted_count.alias("deleted"),
            count("*").alias("remaining"),
            zeroifnull(F.sum(picks)).alias("remaining_picks"),
        )

    return reduce(
        DataFrame.unionByName,
        [purge_table(name, table) for name, table in tables.items()],
    )


def relabel_hero_names(table: Table, heroes: DataFrame) -> DataFrame:
    """Update hero names in stored events from the dimension, leaving unmatched heroes unchanged.

    Only partitions with an outdated name are rewritten. Returns the changed events with their
    ``old_name`` and ``new_name``.
    """
    new_names = heroes.withColumnRenamed("hero_name", "new_name")
    outdated = (
        table.read().join(new_names, "hero_id").filter("NOT hero_name <=> new_name")
    )
    if partitions := table.partition_counts(outdated):
        joined = table.read(partitions).join(new_names, "hero_id", "left")
        corrected = joined.withColumn("hero_name", coalesce("new_name", "hero_name"))
        table.overwrite(corrected, partitions)
    return outdated.withColumnRenamed("hero_name", "old_name")


def backfill_events(
    table: KeyedTable, documents: DataFrame, heroes: DataFrame
) -> DataFrame:
    """Merge a bulk load of documents into the keyed event table without overwriting newer events.

    Returns the ``action`` for each incoming key: ``inserted``, ``replaced``, or ``stale`` if
    the stored event has a later timestamp. A replaced row keeps its version, so the table's
    regular writer is unaffected. A Bloom filter lets matches absent from the load skip the joins.
    """
    events = flatten_fetches(filter_not_null(documents, "match_id"), heroes)
    latest_events = latest(
        events, EVENT_KEY, ["timestamp", *FETCH_ORDER_SCHEMA.names]
    ).select(*EVENT_COLUMNS)
    match_ids = filter_not_null(documents, "match_id").select("match_id")
    partitions = table.partition_counts(match_ids)
    existing, unchanged = split_by_bloom_filter(table.read(partitions), match_ids)
    metadata_columns = [name for name in existing.columns if name not in EVENT_COLUMNS]
    existing_metadata = existing.select(
        *EVENT_KEY, *metadata_columns, col("timestamp").alias("stored_at")
    )
    action = (
        when(col("doc_id").isNull(), "inserted")
        .when(col("stored_at") > col("timestamp"), "stale")
        .otherwise("replaced")
    )
    classified = latest_events.join(
        existing_metadata, list(EVENT_KEY), "left"
    ).withColumn("action", action)
    staged = materialize(add_document_ids(classified), "load")
    upserts = staged.filter("action != 'stale'").select(*existing.columns)
    merged = existing.join(upserts, "doc_id", "left_anti").unionByName(upserts)
    table.overwrite(merged, partitions, unmoved=unchanged)
    return staged.select(*EVENT_KEY, "action")


def compact_event_log(log: DataFrame, root: str) -> DataFrame:
    """Write a compacted copy of the log with only the latest record for each match and slot.

    Records keep their keys, values and offsets. Those without a match or slot are quarantined.
    Returns the retained records, each with the number of identical ``retries`` and of
    ``older_versions`` that were dropped for it. Deduplication runs on digests, so the payloads
    are shuffled at most once.
    """
    records = with_events(log, EVENT_KEY).select(
        *LOG_ORDER, *EVENT_KEY, unhex(sha2("value", 256)).alias("digest")
    )
    records = materialize(records, "digests")
    versions = (
        filter_not_null(records, *EVENT_KEY)
        .groupBy(*EVENT_KEY, "digest")
        .agg(count("*").alias("copies"), F.max(F.struct(*LOG_ORDER)).alias("position"))
    )
    latest_positions = (
        versions.groupBy(*EVENT_KEY)
        .agg(
            F.max("position").alias("position"),
            max_by("copies", "position").alias("copies"),
            F.sum("copies").alias("records"),
        )
        .selectExpr(
            *EVENT_KEY,
            *[f"position.{name}" for name in _LOG_POSITION],
            "copies - 1 AS retries",
            "records - copies AS older_versions",
        )
    )
    null_key_records = records.filter("match_id IS NULL OR player_slot IS NULL")
    # Overwrite the compacted log last, since it may also be the input.
    write_table(
        log.join(null_key_records, _LOG_POSITION, "semi"), root, "compacted/quarantine"
    )
    return write_table(log.join(latest_positions, _LOG_POSITION), root, "compacted/log")
