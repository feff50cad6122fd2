"""Queries that run a batch job against new scratch stores and report on its output."""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from matchlog.operators import stats
from matchlog.operators.batches import split_ordered_batches
from matchlog.operators.latest import filter_not_null
from matchlog.plans import (
    batch,
    collector,
    incremental,
    layers,
    maintenance,
    retention,
    warehouse,
)
from matchlog.plans.daily import DailyEvents
from matchlog.plans.stores import Stores
from matchlog.queries.statistics import REPORT_TIME
from matchlog.schemas import (
    EVENT_COLUMNS,
    EVENT_KEY,
    EVENT_LOG,
    HERO_RUN_STATS,
    LONG,
    struct,
)
from matchlog.session import run_concurrently
from matchlog.sources import archive, serving
from matchlog.sources.landing import Landing, repartition_small_input
from matchlog.sources.outputs import Sink
from matchlog.sources.scratch import materialize, new_scratch_path
from matchlog.sources.tables import TableLayout, Table
from matchlog.streaming.ingest import EventUpsertJob
from matchlog.streaming.replay import ReplaySource, replay

# File formats for exporting statistics to external systems, mapped to their writer options.
FILE_SINKS = {"json": {"compression": "gzip"}, "csv": {"header": "true", "sep": "|"}}

# Each published table's id, name, games and wins columns, and their common names in reports.
_PUBLISHED_COLUMNS = {
    "hero_stats": (*stats.HERO_KEY, "total_picks", "total_wins"),
    "player_performance": (*stats.PLAYER_KEY, "games_played", "wins"),
}
_ENTITY_COLUMNS = ("entity_id", "entity_name", "games", "wins")


def _create_scratch_stores(spark: SparkSession) -> Stores:
    return Stores(new_scratch_path(spark, "stores"))


def _unique_database_name() -> str:
    return f"{warehouse.DEFAULT_DATABASE}_{uuid.uuid4().hex}"


def collector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest listings and raw responses into all collector stores and return one row per run."""
    landing = Landing(spark, data_dir)
    listings = landing.match_listings()
    responses = landing.match_responses()
    return collector.run_ingest(
        listings, responses, landing.heroes(), _create_scratch_stores(spark).root
    )


def batch_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch layer over the full log and return one row of totals and match trends."""
    log = repartition_small_input(Landing(spark, data_dir).event_log())
    return batch.run_batch(log, _create_scratch_stores(spark).root)


def documents_to_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both layers on the landed documents and return the hero statistics from each."""
    landing = Landing(spark, data_dir)
    return layers.run_both_layers(
        landing.match_documents(),
        landing.heroes(),
        _create_scratch_stores(spark).root,
        _unique_database_name(),
    )


def warehouse_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the event and statistics tables, then run the standard SQL reports."""
    root = _create_scratch_stores(spark).root
    database = _unique_database_name()
    batch.build_warehouse(Landing(spark, data_dir).player_events(), root)
    warehouse.register_tables(spark, root, database)
    return warehouse.standard_reports(spark, database)


def warehouse_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same warehouse from the full log, the compacted log and an empty log in turn.

    The tables are registered once. After each build they are audited by path and by catalog name.
    """
    root = _create_scratch_stores(spark).root
    database = _unique_database_name()
    log = repartition_small_input(Landing(spark, data_dir).event_log())
    compacted = maintenance.compact_event_log(log, root).select(*EVENT_LOG.names)
    audits = []
    for build_number, records in enumerate([log, compacted, log.limit(0)], start=1):
        batch.run_batch(records, root)
        if build_number == 1:
            warehouse.register_tables(spark, root, database)
        audit = warehouse.audit_warehouse(spark, root, database)
        audits.append(
            materialize(audit.select(lit(build_number).alias("build"), "*"), "audit")
        )
    retention.clear_superseded(spark, root)
    return reduce(DataFrame.union, audits)


def restore_hero_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the keyed hero table from the saved snapshots."""
    snapshots = repartition_small_input(Landing(spark, data_dir).hero_snapshots())
    table, _ = maintenance.restore_hero_stats(
        snapshots, _create_scratch_stores(spark).root
    )
    restored = serving.expand_version_columns(
        table.read(), maintenance.SNAPSHOT_ORDER_SCHEMA
    )
    return restored.select("doc_id", "snapshot_id", *HERO_RUN_STATS.names)


def shared_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four writers in turn on two shared serving tables; return each row with its last writer."""
    landing = Landing(spark, data_dir)
    stores = _create_scratch_stores(spark)
    listings = landing.match_listings()
    responses = landing.match_responses()
    log = repartition_small_input(landing.event_log())
    collector.run_ingest(listings, responses, landing.heroes(), stores.root)
    replay(
        partial(EventUpsertJob, spark, stores.root), ReplaySource(log, "appended_at")
    )
    maintenance.load_conformed(log, stores.root)
    hero_table, _ = maintenance.restore_hero_stats(
        repartition_small_input(landing.hero_snapshots()), stores.root
    )

    def select_report_columns(
        name: str, table: Table, *metric_columns: str
    ) -> DataFrame:
        table_name = lit(name).alias("table_name")
        return table.read().select(
            table_name, "doc_id", "writer", *stats.HERO_KEY, *metric_columns
        )

    event_report = select_report_columns(
        "events", Table(spark, stores.events), "result", "kills", "gpm"
    )
    hero_report = select_report_columns(
        "hero_stats", hero_table, "total_picks", "total_wins"
    )
    return event_report.unionByName(hero_report, allowMissingColumns=True)


def purge_unpicked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both serving tables, delete rows with no hero picked and return one row per table."""
    stores = _create_scratch_stores(spark)
    event_table = serving.upsert_events(
        Landing(spark, data_dir).player_events(), stores.events
    )
    pick_counts = (
        event_table.read().groupBy("hero_id").agg(count("*").alias("total_picks"))
    )
    hero_table = Table(
        spark, f"{stores.published}/hero_picks", TableLayout(pick_counts.schema)
    )
    hero_table.append(pick_counts)
    return maintenance.purge_unpicked({"events": event_table, "hero_stats": hero_table})


def archive_raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the responses in batches and return the latest raw document for each match."""
    store = archive.Archive(spark, _create_scratch_stores(spark).archive)
    for responses in split_ordered_batches(
        Landing(spark, data_dir).match_responses(), "run_id", 2
    ):
        archive.archive_raw_matches(repartition_small_input(responses), store)
    return store.read()


def conform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log's valid events into the keyed table and return each record's validation result."""
    log = repartition_small_input(Landing(spark, data_dir).event_log())
    validation_results, _ = maintenance.load_conformed(
        log, _create_scratch_stores(spark).root
    )
    output_columns = ["match_id", "hero_id", "kills", "gpm", "kda", "radiant_win"]
    return validation_results.select(
        "log_partition", "log_offset", "verdict", "bad_fields", *output_columns
    )


def upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event history in batches and return the keyed event table."""
    path = _create_scratch_stores(spark).events
    for events in split_ordered_batches(
        Landing(spark, data_dir).player_events(), "event_id"
    ):
        table = serving.upsert_events(events, path)
    stored_events = serving.expand_version_columns(table.read(), struct(event_id=LONG))
    return stored_events.select("doc_id", "event_id", *EVENT_COLUMNS)


def upsert_hero_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-run hero statistics and return each hero's row from the latest run it appears in."""
    path = _create_scratch_stores(spark).hero_stats
    for events in split_ordered_batches(
        Landing(spark, data_dir).player_events(), "run_id", 2
    ):
        table = serving.upsert_hero_stats(stats.hero_run_stats(events), path)
    return serving.expand_version_columns(table.read(), struct(run_id=LONG)).select(
        "doc_id", *stats.HERO_KEY, "run_id", "total_picks", "total_wins", "win_rate"
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both serving tables from the event history and count their rows."""
    stores = _create_scratch_stores(spark)
    history = Landing(spark, data_dir).player_events()
    run_concurrently(
        spark,
        lambda: serving.upsert_events(history, stores.events),
        lambda: serving.upsert_hero_stats(
            stats.hero_run_stats(history), stores.hero_stats
        ),
    )
    return serving.count_table_rows(spark, stores.serving)


def _compute_statistics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    history = Landing(spark, data_dir).player_events()
    stats_dfs = stats.hero_stats(history, REPORT_TIME), stats.player_performance(
        history
    )
    materialized = run_concurrently(
        spark, *(partial(materialize, df, "statistics") for df in stats_dfs)
    )
    return dict(zip(_PUBLISHED_COLUMNS, materialized))


def _publish_to_sink(target: str, rows: DataFrame, sink: Sink) -> DataFrame:
    published, _ = serving.publish_stats(rows, sink)
    return published.withColumnsRenamed(
        dict(zip(_PUBLISHED_COLUMNS[target], _ENTITY_COLUMNS))
    ).select(
        lit(sink.format).alias("sink"),
        lit(target).alias("target"),
        *_ENTITY_COLUMNS,
        "win_rate",
        "avg_kda",
        "superseded",
    )


def _publish_statistics(
    spark: SparkSession, data_dir: str, formats: dict[str, dict[str, str]]
) -> DataFrame:
    root = _create_scratch_stores(spark).published
    publish_actions = [
        partial(
            _publish_to_sink,
            target,
            df,
            Sink(f"{root}/{file_format}/{target}", file_format, options),
        )
        for target, df in _compute_statistics(spark, data_dir).items()
        for file_format, options in formats.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *publish_actions))


def publish_keyed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hero and player statistics keyed by id and return the rows of both tables."""
    return _publish_statistics(spark, data_dir, {"parquet": {}}).select(
        "target", *_ENTITY_COLUMNS, "superseded"
    )


def publish_to_sinks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export hero and player statistics as compressed JSON and as CSV; return the exported rows."""
    return _publish_statistics(spark, data_dir, FILE_SINKS).drop("superseded")


def merge_documents_into_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the keyed event table from the landed documents and return each key's merge action."""
    landing = Landing(spark, data_dir)
    history = filter_not_null(landing.player_events(), *EVENT_KEY)
    table = serving.upsert_events(history, _create_scratch_stores(spark).events)
    actions = maintenance.backfill_events(
        table, landing.match_documents(), landing.heroes()
    )
    merged = (
        table.read()
        .join(actions, list(EVENT_KEY), "left")
        .fillna("untouched", ["action"])
    )
    output_columns = ["action", "timestamp", "account_id", "hero_id", "result", "kills"]
    return merged.select(*EVENT_KEY, *output_columns)


def incremental_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player totals incrementally from the log, one week at a time."""
    log = Landing(spark, data_dir).event_log()
    return incremental.update_player_totals(log, _create_scratch_stores(spark).root)


def compact_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log; return retained records with counts of dropped retries and older versions."""
    log = repartition_small_input(Landing(spark, data_dir).event_log())
    compacted = maintenance.compact_event_log(log, _create_scratch_stores(spark).root)
    return compacted.select(
        *EVENT_KEY, "log_partition", "log_offset", "retries", "older_versions"
    )


def relabel_hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct hero names in the keyed event table and count affected rows and runs per old name."""
    landing = Landing(spark, data_dir)
    path = _create_scratch_stores(spark).events
    version_schema = struct(event_id=LONG, run_id=LONG)
    table = serving.upsert_events(landing.player_events(), path, version_schema.names)
    changed = serving.expand_version_columns(
        maintenance.relabel_hero_names(table, landing.heroes()), version_schema
    )
    return changed.groupBy("hero_id", "old_name", "new_name").agg(
        count("*").alias("changed_rows"), count_distinct("run_id").alias("runs")
    )


def daily_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the event history to daily partitions in batches and return one summary row per day."""
    daily_events = DailyEvents(spark, _create_scratch_stores(spark).root)
    for events in split_ordered_batches(
        Landing(spark, data_dir).player_events(), "event_id"
    ):
        daily_events.apply(events)
    return daily_events.summary()
