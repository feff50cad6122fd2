"""Test that streaming jobs match batch results despite out-of-order input and restarts."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import monotonically_increasing_id, pmod, xxhash64

from matchlog.plans.retention import list_superseded_folders
from matchlog.plans.stores import Stores
from matchlog.sources.event_log import decode_events
from matchlog.sources.landing import Landing
from matchlog.sources.tables import Table
from matchlog.streaming import dashboards, ingest, monitors, players
from matchlog.streaming.job import read_file_stream
from matchlog.streaming.replay import ReplaySource, replay
from tests.compare import assert_matches_reference_sql
from tests.faults import stopped_at_commit
from tests.rows import at, history, log, values


def run_with_commit_failure(job_factory, inputs, last_table, base_dir):
    """Run the inputs as two out-of-order batches, failing the second once at its last commit."""
    spark = inputs[0].sparkSession
    input_dirs = [str(base_dir / f"inbox-{i}") for i in range(len(inputs))]

    def write_batch(batch_index):
        for df, input_dir in zip(inputs, input_dirs):
            bucket = pmod(xxhash64(monotonically_increasing_id()), 2)
            df.filter(bucket == batch_index).write.mode("append").parquet(input_dir)

    def run_job():
        streams = [
            read_file_stream(spark, input_dir, df.schema)
            for df, input_dir in zip(inputs, input_dirs)
        ]
        job_factory().start(*streams).awaitTermination()

    write_batch(0)
    run_job()
    write_batch(1)
    with stopped_at_commit(last_table):
        run_job()
    run_job()
    return job_factory().read()


@pytest.mark.parametrize(
    ("query", "job", "sources", "last_table"),
    [
        (
            "stream_hero_stats",
            dashboards.HeroStatsJob,
            ["event_log"],
            "cumulative_hero_stats",
        ),
        (
            "stream_dashboard_windows",
            dashboards.DashboardWindowsJob,
            ["player_events"],
            "counts",
        ),
        (
            "stream_match_assembly",
            monitors.MatchAssemblyJob,
            ["event_log"],
            "assembled_fetches",
        ),
        (
            "stream_player_form",
            players.PlayerFormJob,
            ["player_events"],
            "recent_games",
        ),
        (
            "stream_activity_sessions",
            players.ActivitySessionsJob,
            ["player_events"],
            "activity",
        ),
        (
            "stream_fetch_deadlines",
            monitors.FetchDeadlinesJob,
            ["match_listings", "match_responses"],
            "request_answers",
        ),
    ],
)
def test_job_recovers_from_commit_failure(
    spark, unruly_tables, root, tmp_path, query, job, sources, last_table
):
    inputs = [getattr(Landing(spark, unruly_tables), source)() for source in sources]
    result = run_with_commit_failure(
        partial(job, spark, root), inputs, last_table, tmp_path
    )
    assert_matches_reference_sql(result, query, unruly_tables)


@pytest.mark.parametrize("failing_store", ["/log", "serving/events"])
def test_ingest_processes_each_fetch_exactly_once(
    spark, unruly_tables, root, tmp_path, failing_store
):
    landing = Landing(spark, unruly_tables)
    job_factory = partial(ingest.DocumentIngestJob, spark, root, landing.heroes())
    result = run_with_commit_failure(
        job_factory, [landing.match_documents()], failing_store, tmp_path
    )
    assert_matches_reference_sql(result, "stream_ingest_job", unruly_tables)


def test_malformed_records_are_quarantined_exactly_once(
    spark, unruly_tables, root, tmp_path
):
    records = Landing(spark, unruly_tables).event_log()
    run_with_commit_failure(
        partial(ingest.EventUpsertJob, spark, root),
        [records],
        "serving/events",
        tmp_path,
    )
    key_columns = ("log_partition", "log_offset")
    quarantined = values(Table(spark, Stores(root).quarantine).read(), *key_columns)
    assert quarantined == values(
        decode_events(records).filter("malformed"), *key_columns
    )


def test_small_state_uses_few_shuffle_partitions(spark, root, tmp_path):
    input_dir = str(tmp_path / "inbox")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    log(spark, {"hero_id": 1}).write.parquet(input_dir)
    job = dashboards.HeroStatsJob(spark, root)
    query = job.start(
        read_file_stream(spark, input_dir, *job.inputs), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        log(spark, {"hero_id": 1}, {"hero_id": 2}).write.mode("append").parquet(
            input_dir
        )
        query.processAllAvailable()
        (state_metrics,) = query.lastProgress["stateOperators"]
    finally:
        query.stop()
    assert values(job.read(), "hero_id", "total_picks") == [(1, 2), (2, 1)]
    assert state_metrics["numShufflePartitions"] == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


@pytest.mark.parametrize("catch_up", [2, 30])
def test_live_dashboard_counts_all_late_events(
    spark, unruly_tables, root, tmp_path, catch_up
):
    job_factory = partial(dashboards.LiveDashboardJob, spark, root, "3 days", catch_up)
    events = Landing(spark, unruly_tables).player_events()
    counts = run_with_commit_failure(job_factory, [events], "counts", tmp_path)
    assert_matches_reference_sql(counts, "stream_dashboard_windows", unruly_tables)
    assert Table(spark, f"{root}/live-dashboard/waiting").read().isEmpty() == (
        catch_up == 2
    )


def test_far_future_timestamp_does_not_affect_other_windows(spark, root):
    timestamps = [
        at(days=400),
        at(hours=5),
        at(hours=5),
        at(hours=4.5),
        at(hours=5),
        at(hours=1),
    ]
    events = history(
        spark, *[{"timestamp": ts, "hero_name": "Alpha"} for ts in timestamps]
    )
    source = ReplaySource(events, "event_id")
    counts = replay(
        partial(dashboards.LiveDashboardJob, spark, root, "1 hour"),
        source,
        deliveries=2,
    )
    assert values(counts, "window_start", "events") == sorted(
        Counter(timestamps).items()
    )


def test_running_job_can_delete_superseded_versions(spark, root, tmp_path):
    input_dir = str(tmp_path / "inbox")
    log(spark, {"hero_id": 1}, {"hero_id": 1}).repartitionByRange(
        2, "log_offset"
    ).write.parquet(input_dir)
    job = dashboards.HeroStatsJob(spark, root)
    job.start(
        read_file_stream(spark, input_dir, *job.inputs, max_files=1), clear_every=1
    ).awaitTermination()
    assert values(job.read(), "total_picks") == [(2,)]
    assert list_superseded_folders(spark, root) == []
