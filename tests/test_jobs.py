"""Tests for batch job failure recovery, idempotent reruns and incremental input."""

import json
import os
from datetime import date
from functools import partial
from pathlib import Path

from matchlog import schemas
from matchlog.plans import batch, collector, incremental, layers, maintenance, warehouse
from matchlog.plans.daily import DailyEvents
from matchlog.plans.stores import Stores
from matchlog.sources.archive import Archive
from matchlog.sources.event_log import read_event_log
from matchlog.sources.landing import Landing
from matchlog.sources.serving import upsert_events
from matchlog.sources.tables import Table
from matchlog.streaming.ingest import EventUpsertJob
from matchlog.streaming.replay import ReplaySource, replay
from tests.compare import assert_matches_reference_sql
from tests.faults import stopped_at_commit
from tests.rows import at, make_df, heroes, history, log, values


def test_collector_resumes_without_losing_or_duplicating_runs(
    spark, unruly_tables, root
):
    landing = Landing(spark, unruly_tables)
    forwarded = []

    def run_collector(run_filter):
        listings = landing.match_listings().filter(run_filter)
        return collector.run_ingest(
            listings,
            landing.match_responses(),
            landing.heroes(),
            root,
            forward=forwarded.append,
        )

    run_collector("run_id < 2")
    with stopped_at_commit("serving/events"):
        run_collector("run_id < 3")
    run_collector("true")
    report = run_collector("true")
    assert_matches_reference_sql(report, "collector_job", unruly_tables)
    runs = report.orderBy("run_id").collect()
    logged_count = read_event_log(spark, Stores(root).log).count()
    assert (
        logged_count
        == sum(run.events for run in runs)
        == sum(df.count() for df in forwarded)
    )
    snapshot_path = Path(Stores(root).snapshots, f"hero_stats-{runs[-1].run_id}.json")
    picks = [hero["total_picks"] for hero in json.loads(snapshot_path.read_text())]
    assert (sum(picks), picks) == (runs[-1].events, sorted(picks, reverse=True))


def test_late_arriving_responses_and_runs_match_single_pass_ingest(
    spark, unruly_tables, root
):
    landing = Landing(spark, unruly_tables)
    listings = landing.match_listings()
    responses = landing.match_responses()
    hero_dim = landing.heroes()

    def ingest_and_read_stores(store_root, *batch_filters):
        for run_filter, response_filter in batch_filters:
            report = collector.run_ingest(
                listings.filter(run_filter),
                responses.filter(response_filter),
                hero_dim,
                store_root,
            )
        stores = Stores(store_root)
        serving_dfs = [Table(spark, path).read() for path in stores.serving.values()]
        log_df = read_event_log(spark, stores.log).select(
            "log_partition", "key", "value"
        )
        snapshots = [file.read_text() for file in Path(stores.snapshots).glob("*.json")]
        return [
            *map(
                values,
                [report, *serving_dfs, log_df, Archive(spark, stores.archive).read()],
            ),
            snapshots,
        ]

    partial_filters = [("run_id > 2", "false"), ("run_id > 0", "requested_id % 2 = 0")]
    expected = ingest_and_read_stores(f"{root}/once", ("true", "true"))
    assert (
        ingest_and_read_stores(f"{root}/late", *partial_filters, ("true", "true"))
        == expected
    )


def test_writers_share_serving_tables_with_last_write_wins(spark, root):
    stores = Stores(root)
    event = {"match_id": 5, "player_slot": 0, "hero_id": 1}
    body = json.dumps({"match_id": 5, "players": [event | {"kills": 1}]})
    snapshot = {
        "snapshot_id": 1,
        "saved_at": at(days=-9),
        "body": '[{"hero_id": 1, "total_picks": 777}]',
    }

    def run_collector(run_id):
        listings = make_df(
            spark, schemas.MATCH_LISTINGS, [{"run_id": run_id, "pos": 0, "match_id": 5}]
        )
        response = {
            "response_id": run_id,
            "run_id": run_id,
            "requested_id": 5,
            "http_status": 200,
        }
        responses = make_df(spark, schemas.MATCH_RESPONSES, [response | {"body": body}])
        collector.run_ingest(listings, responses, heroes(spark), root)

    def read_serving_rows():
        events, hero_stats = (
            Table(spark, path).read() for path in stores.serving.values()
        )
        return values(events, "writer", "kills") + values(
            hero_stats, "writer", "total_picks"
        )

    run_collector(1)
    maintenance.load_conformed(log(spark, event | {"kills": "2"}), root)
    assert read_serving_rows() == [("conform", 2), ("collect", 1)]
    replay(
        partial(EventUpsertJob, spark, root),
        ReplaySource(log(spark, event | {"kills": 3}), "log_offset"),
    )
    maintenance.restore_hero_stats(
        make_df(spark, schemas.HERO_SNAPSHOTS, [snapshot]), root
    )
    assert read_serving_rows() == [("stream", 3), ("restore", 777)]
    run_collector(2)
    assert read_serving_rows() == [("collect", 1), ("collect", 1)]


def test_failure_between_layers_does_not_duplicate_log_appends(
    spark, unruly_tables, root
):
    landing = Landing(spark, unruly_tables)
    documents = landing.match_documents()
    hero_dim = landing.heroes()
    with stopped_at_commit("warehouse/match_events"):
        layers.run_both_layers(
            documents.filter("fetch_id < 40"), hero_dim, root, "layers"
        )
    result_df = layers.run_both_layers(documents, hero_dim, root, "layers")
    assert_matches_reference_sql(result_df, "documents_to_warehouse_job", unruly_tables)


def test_empty_log_writes_no_output(spark, root):
    assert batch.run_batch(log(spark), root).isEmpty()
    assert not Path(root).exists()


def test_failed_batch_raises_and_rerun_overwrites_tables(spark, root):
    event = {"match_id": 1, "player_slot": 0, "hero_id": 1}
    messages = log(spark, event, event, "{bad")
    with stopped_at_commit("published/hero_stats"):
        batch.run_batch(messages, root)
    for _ in range(2):
        warehouse.register_tables(spark, root, "rerun")
        assert spark.table("rerun.match_events").count() == 3
    summary = batch.run_batch(messages, root, dedupe=True)
    assert values(summary, "total_events", "unique_heroes", "total_matches") == [
        (2, 2, 2)
    ]
    assert spark.table("rerun.match_events").count() == 2
    assert spark.read.parquet(f"{root}/warehouse/match_events").count() == 2
    assert values(spark.table("rerun.hero_stats"), "hero_id", "total_picks") == [
        (None, 1),
        (1, 1),
    ]


def test_register_tables_resolves_relative_root(spark, root):
    relative_root = os.path.relpath(f"{root}/it's here")
    batch.build_warehouse(history(spark, {"duration": 60}), relative_root)
    for _ in range(2):
        warehouse.register_tables(spark, relative_root, "relative")
        assert values(spark.table("relative.match_events"), "duration") == [(60,)]


def test_player_totals_recover_from_failure_and_process_new_records(
    spark, unruly_tables, root
):
    log_df = Landing(spark, unruly_tables).event_log()
    with stopped_at_commit("player_totals", after=2):
        incremental.update_player_totals(log_df.filter("log_offset < 400000"), root)
    incremental.update_player_totals(log_df, root)
    version = Table(spark, f"{root}/player_totals").version
    totals = incremental.update_player_totals(log_df, root)
    assert_matches_reference_sql(totals, "incremental_player_stats", unruly_tables)
    assert Table(spark, f"{root}/player_totals").version == version


def test_batch_rewrites_only_affected_daily_partitions(spark, root):
    initial_events = [{"timestamp": at(days=day)} for day in range(3)]
    events = history(spark, *initial_events, {"match_id": 1, "timestamp": None})
    daily = DailyEvents(spark, root)
    daily.apply(events.filter("event_id <= 3"))
    unaffected_dirs = daily.table.folders(["2025-03-04", "2025-03-05"])
    with stopped_at_commit("daily_events"):
        daily.apply(events)
    daily = DailyEvents(spark, root)
    assert daily.apply(events) == {"2025-03-03", "null"}
    assert daily.apply(events) == set()
    assert (
        daily.table.folders(["2025-03-03", "2025-03-04", "2025-03-05"])
        == unaffected_dirs
    )
    assert values(daily.summary(), "event_date", "events", "moved_out")[:2] == [
        (None, 1, 0),
        (date(2025, 3, 3), 0, 1),
    ]


def test_relabel_updates_only_hero_names_and_is_idempotent(spark, root):
    hero_names = [
        (1, "alpha"),
        (1, None),
        (2, "Beta"),
        (3, "Unlisted"),
        (None, "Nobody"),
    ]
    events = history(
        spark,
        *[{"hero_id": hero_id, "hero_name": name} for hero_id, name in hero_names],
    )
    table = upsert_events(events, root)
    other_values = values(table.read().drop("hero_name"))
    assert maintenance.relabel_hero_names(table, heroes(spark)).count() == 2
    version = table.version
    assert maintenance.relabel_hero_names(table, heroes(spark)).isEmpty()
    assert (values(table.read().drop("hero_name")), table.version) == (
        other_values,
        version,
    )
    names = [name for _, name in values(table.read(), "version", "hero_name")]
    assert names == ["Alpha", "Alpha", "Beta", "Unlisted", "Nobody"]


def test_backfill_is_idempotent(spark, unruly_tables, root):
    landing = Landing(spark, unruly_tables)
    table = upsert_events(landing.player_events(), root, ["run_id", "event_id"])
    maintenance.backfill_events(table, landing.match_documents(), landing.heroes())
    rows_before = values(table.read().selectExpr("to_json(struct(*))"))
    rerun_df = maintenance.backfill_events(
        table, landing.match_documents(), landing.heroes()
    )
    assert rerun_df.filter("action = 'inserted'").isEmpty()
    assert values(table.read().selectExpr("to_json(struct(*))")) == rows_before


def test_compaction_reconciles_record_counts_and_is_idempotent(
    spark, unruly_tables, root
):
    log_df = Landing(spark, unruly_tables).event_log()
    retained_df = maintenance.compact_event_log(log_df, root)
    quarantined_count = spark.read.parquet(f"{root}/compacted/quarantine").count()
    valid_count = retained_df.selectExpr("sum(1 + retries + older_versions)").first()[0]
    assert valid_count + quarantined_count == log_df.count()
    compacted_df = read_event_log(spark, f"{root}/compacted/log")
    assert set(values(compacted_df)) <= set(values(log_df))
    assert (
        retained_df.count() == maintenance.compact_event_log(compacted_df, root).count()
    )


def test_restore_counts_skipped_records_and_is_idempotent(spark, root):
    # Synthetic snapshots, one of them deliberately truncated.
    bodies = [
        '[{"hero_id": 1}, {"hero_id": 2, "avg_gpm": "n/a"}, {}, 5]',
        '[{"hero_id": 3}',
        "[]",
    ]
    rows = [
        {"snapshot_id": i, "saved_at": at(), "body": body}
        for i, body in enumerate(bodies)
    ]
    for _ in range(2):
        _, counts = maintenance.restore_hero_stats(
            make_df(spark, schemas.HERO_SNAPSHOTS, rows), root
        )
        assert counts == {"accepted": 1, "rejected": 3, "unreadable": 1, "stored": 1}


def test_load_conformed_writes_only_accepted_events(spark, root):
    messages = log(spark, {"match_id": "1"}, {"match_id": 2, "kills": "many"}, "ping")
    _, counts = maintenance.load_conformed(messages, root)
    assert counts == {"accepted": 1, "rejected": 1, "malformed": 1}
    assert values(Table(spark, Stores(root).events).read(), "doc_id") == [("1_None",)]
