"""The collector: ingest listings and raw responses into the archive, log and serving tables.

Progress is tracked per listing entry, as the last response processed for it. A *pass* processes
every entry that is new or has a newer response, so runs and responses may arrive in any order. All
runs in a pass are processed together. This is equivalent to processing them sequentially, because
every write is ordered by run and by position within the run.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from matchlog.operators.flatten import flatten_matches
from matchlog.operators.listings import (
    BATCH_SIZE,
    resolve_match_details,
    select_match_batch,
)
from matchlog.operators.stats import hero_run_stats
from matchlog.operators.timeline import running_totals
from matchlog.plans.stores import Stores
from matchlog.schemas import EVENT, EVENT_KEY, BOOLEAN, INT, LONG, struct, subset
from matchlog.session import run_concurrently
from matchlog.sources.archive import Archive
from matchlog.sources.event_log import append_events
from matchlog.sources.files import HIGH_COMPRESSION_CODEC
from matchlog.sources.scratch import materialize, materialize_with_metrics
from matchlog.sources.serving import upsert_events, upsert_hero_stats
from matchlog.sources.snapshots import export_hero_stats
from matchlog.sources.tables import (
    BatchId,
    KeyedTable,
    TableLayout,
    id_range_partition_sql,
)

logger = logging.getLogger(__name__)

WRITER = "collect"

_WRITE_ORDER = ["run_id", "pos", "player_pos"]
_ENTRY_VERSION_KEY = ["run_id", "pos", "response_id"]
# ``fresh`` is true if the entry itself changed in its pass, false if only others in its run did.
_ENTRIES_LAYOUT = TableLayout(
    struct(
        run_id=LONG,
        pos=INT,
        match_id=LONG,
        response_id=LONG,
        pass_no=LONG,
        fresh=BOOLEAN,
    ),
    partition_by=id_range_partition_sql("run_id", width=1 << 14),
    keys=["run_id", "pos"],
    order=["pass_no"],
)
# Tracks the first run that wrote each serving table key: either a match and slot, or a hero.
_SERVING_KEY = [*EVENT_KEY, "hero_id"]
_FIRST_RUNS_LAYOUT = TableLayout(
    struct(subset(EVENT, *_SERVING_KEY), run_id=LONG),
    partition_by=id_range_partition_sql("match_id"),
    keys=_SERVING_KEY,
    totals={"run_id": "min(run_id)"},
)
_COUNT_COLUMNS = ["listed", "collected", "failed", "events", "heroes"]
_RUN_TOTALS = {name: f"max_by({name}, pass_no)" for name in _COUNT_COLUMNS} | {
    "pass_no": "max(pass_no)",
    "new_events": "sum(new_events)",
    "new_heroes": "sum(new_heroes)",
}
_RUNS_LAYOUT = TableLayout(
    struct(run_id=LONG, **dict.fromkeys(_RUN_TOTALS, LONG)),
    keys=["run_id"],
    totals=_RUN_TOTALS,
)


def run_ingest(
    listings: DataFrame,
    responses: DataFrame,
    heroes: DataFrame,
    root: str,
    batch_size: int = BATCH_SIZE,
    forward: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Ingest unprocessed entries into the stores under ``root`` and return a report on every run.

    A pass records its entries first and is marked complete only after all its writes, each of which
    is idempotent. Rerunning after an interruption therefore neither loses nor duplicates events.
    Events already delivered are retained even if a later response for their entry fails.

    The report gives each run's listed, collected and failed matches, its event and hero counts, and
    the cumulative events and heroes stored as of that run. ``forward``, such as
    ``KafkaTopic.send``, receives every event at least once.
    """
    spark = listings.sparkSession
    entries = KeyedTable(spark, f"{root}/collector/entries", _ENTRIES_LAYOUT)
    runs = KeyedTable(spark, f"{root}/collector/runs", _RUNS_LAYOUT)
    first_runs = KeyedTable(spark, f"{root}/collector/first_runs", _FIRST_RUNS_LAYOUT)

    def finish_pass() -> None:
        batch_id = BatchId(WRITER, entries.version)
        if not entries.version or first_runs.has_applied(batch_id):
            return
        resolved = _resolve_entries(
            entries.read().filter(col("pass_no") == batch_id.number), responses
        )
        documents = resolved.filter("document IS NOT NULL").selectExpr(
            "*", "document.*"
        )
        events = flatten_matches(
            documents, heroes, col("fetched_at"), [*_WRITE_ORDER, "fresh"]
        )
        events = materialize(events, "events", codec=HIGH_COMPRESSION_CODEC)

        def write_stats() -> None:
            stats = materialize(
                hero_run_stats(events, order=_WRITE_ORDER[1:]), "hero-stats"
            )
            counts = _run_counts(resolved, stats, _new_key_deltas(events, first_runs))
            run_concurrently(
                spark,
                lambda: upsert_hero_stats(
                    stats, Stores(root).hero_stats, ["run_id"], WRITER
                ),
                lambda: _export_newest_run(entries, stats, Stores(root).snapshots),
                lambda: runs.upsert(counts, batch_id),
            )

        run_concurrently(
            spark,
            write_stats,
            lambda: _write_fresh_entries(documents, events, Stores(root), batch_id),
        )
        if forward:
            forward(events.filter("fresh").drop("fresh"))
        first_runs.upsert(_select_serving_keys(events), batch_id)

    finish_pass()
    _begin_pass(entries, select_match_batch(listings, batch_size), responses)
    finish_pass()
    cumulative_columns = {"stored_events": "new_events", "stored_heroes": "new_heroes"}
    return running_totals(runs.read(), "run_id", **cumulative_columns).select(
        "run_id", *_COUNT_COLUMNS, *cumulative_columns
    )


def _begin_pass(
    entries: KeyedTable, listed_matches: DataFrame, responses: DataFrame
) -> None:
    """Record all entries of every run that has a changed entry, without reading response bodies."""
    requests = responses.groupBy("run_id", col("requested_id").alias("match_id"))
    latest_responses = requests.agg(F.max("response_id").alias("response_id"))
    seen_versions = entries.read().select(F.struct(*_ENTRY_VERSION_KEY).alias("seen"))
    changed = (
        listed_matches.join(latest_responses, ["run_id", "match_id"], "left")
        .join(seen_versions, F.struct(*_ENTRY_VERSION_KEY) == col("seen"), "left")
        .withColumns(
            {"fresh": col("seen").isNull(), "pass_no": lit(entries.version + 1)}
        )
        .withColumn("wanted", expr("max(fresh) OVER (PARTITION BY run_id)"))
    )
    changed, metrics = materialize_with_metrics(
        changed.filter("wanted").drop("seen", "wanted"),
        "changed-entries",
        last=F.max("run_id"),
    )
    if (last_changed_run := metrics["last"]) is not None:
        newest_run = max(
            last_changed_run, entries.progress.get("newest_run", last_changed_run)
        )
        entries.upsert(
            changed,
            newest_run=newest_run,
            newest_changed=last_changed_run == newest_run,
        )


def _resolve_entries(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Join entries to the documents of their recorded responses, ignoring later responses."""
    recorded_responses = responses.join(
        entries.select("run_id", "response_id"), ["run_id", "response_id"], "semi"
    )
    resolved = resolve_match_details(entries.drop("response_id"), recorded_responses)
    return materialize(resolved, "entries", codec=HIGH_COMPRESSION_CODEC)


def _write_fresh_entries(
    documents: DataFrame, events: DataFrame, stores: Stores, batch_id: BatchId
) -> None:
    """Write new or changed entries to the event table, the log and the archive concurrently."""
    spark = events.sparkSession
    fresh_events = events.filter("fresh")
    serving_table, event_count, *_ = run_concurrently(
        spark,
        lambda: upsert_events(
            fresh_events, stores.events, _WRITE_ORDER, WRITER, batch_id
        ),
        fresh_events.count,
        lambda: append_events(fresh_events, stores.log, _WRITE_ORDER, batch_id),
        lambda: Archive(spark, stores.archive).file(documents.filter("fresh")),
    )
    rejected_count = serving_table.progress["rejected_rows"]
    logger.info(
        "collected events: %s",
        {"accepted": event_count - rejected_count, "rejected": rejected_count},
    )


def _export_newest_run(entries: KeyedTable, stats: DataFrame, folder: str) -> None:
    if entries.progress["newest_changed"]:
        export_hero_stats(stats, entries.progress["newest_run"], folder)


def _select_serving_keys(events: DataFrame) -> DataFrame:
    stack_sql = "stack(2, match_id, player_slot, NULL, NULL, NULL, hero_id)"
    return events.selectExpr(
        "run_id", f"{stack_sql} AS (match_id, player_slot, hero_id)"
    )


def _new_key_deltas(events: DataFrame, first_runs: KeyedTable) -> DataFrame:
    """Return deltas to the number of keys first written by each run.

    A key is reassigned when an earlier run that contains it arrives late.
    """
    serving_keys = _select_serving_keys(events)
    key = F.struct(*_SERVING_KEY).alias("key")
    affected_partitions = (
        first_runs.partition_counts(serving_keys) if first_runs.version else []
    )
    existing_keys = first_runs.read(affected_partitions).select(
        key, col("run_id").alias("former")
    )
    return (
        serving_keys.groupBy(key)
        .agg(F.min("run_id").alias("first"))
        .join(existing_keys, "key", "left")
        .filter("former IS NULL OR first < former")
        .selectExpr(
            "key.hero_id", "stack(2, first, 1L, former, -1L) AS (run_id, change)"
        )
        .filter("run_id IS NOT NULL")
        .selectExpr(
            "run_id",
            "nvl2(hero_id, 0, change) AS new_events",
            "nvl2(hero_id, change, 0) AS new_heroes",
        )
    )


def _run_counts(
    resolved: DataFrame, stats: DataFrame, key_deltas: DataFrame
) -> DataFrame:
    match_counts = resolved.groupBy("run_id", "pass_no").agg(
        count("*").alias("listed"),
        count("document").alias("collected"),
        count_if(col("document").isNull()).alias("failed"),
    )
    pick_counts = stats.groupBy("run_id").agg(
        F.sum("total_picks").alias("events"), count("*").alias("heroes")
    )
    counts = match_counts.join(pick_counts, "run_id", "left")
    return counts.unionByName(key_deltas, allowMissingColumns=True).fillna(0)
