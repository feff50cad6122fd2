"""End-to-end tests for CLI commands that read each other's output under a shared root."""

import shutil
import uuid

import pytest

from matchlog.cli import main
from matchlog.plans.stores import Stores
from matchlog.sources.landing import Landing
from matchlog.sources.tables import KeyedTable
from tests.rows import records


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*argv):
        output_path = str(tmp_path / uuid.uuid4().hex)
        main([*argv, "--save", output_path])
        return records(spark.read.parquet(output_path))

    return run_command


def test_pipeline_from_ingestion_to_reports(spark, run, tiny_tables, root):
    root_args = ("--root", root)
    data_args = ("--data", tiny_tables)
    runs = run("collect", *data_args, *root_args, "--batch-size", "5")
    listing_counts = (
        Landing(spark, tiny_tables).match_listings().groupBy("run_id").count().collect()
    )
    assert {row["run_id"]: row["listed"] for row in runs} == {
        run_id: min(count, 5) for run_id, count in listing_counts
    }
    logged_count = sum(row["events"] for row in runs)
    stored_count = max(row["stored_events"] for row in runs)
    hero_count = max(row["stored_heroes"] for row in runs)

    assert run("batch", *root_args)[0]["total_events"] == logged_count
    statement = "SELECT sum(total_picks) AS picks FROM matchlog.hero_stats"
    assert run("sql", *root_args, "--statement", statement) == [{"picks": logged_count}]
    assert (
        sum(row["games_played"] for row in run("player-totals", *root_args))
        == logged_count
    )
    sink_args = (
        "--to",
        f"{root}/outside",
        "--format",
        "csv",
        "--option",
        "header=true",
    )
    assert (
        sum(
            row["total_picks"]
            for row in run("publish", "hero_stats", *root_args, *sink_args)
        )
        == logged_count
    )
    assert run("retention", *root_args) == []
    null_match_count = (
        KeyedTable(spark, Stores(root).events).read().filter("match_id IS NULL").count()
    )
    assert run("compact-log", *root_args)[0]["kept"] == stored_count - null_match_count

    team_args = ("--term", "team=Dire", "--term", "team=Radiant")
    panels = run("dashboard", *root_args, "--start", "2025-01-01", *team_args)
    assert (
        sum(row["events"] for row in panels if row["panel"] == "team") == stored_count
    )

    assert len(run("restore", *root_args)) == hero_count
    assert [
        "serving/hero_stats/" in row["folder"] for row in run("retention", *root_args)
    ] == [True]
    assert run("relabel", *data_args, *root_args) == []
    assert {row["deleted"] for row in run("purge", *root_args)} == {0}
    actions = {
        row["action"]: row["count"] for row in run("backfill", *data_args, *root_args)
    }
    row_counts = {
        row["table_name"]: row["row_count"] for row in run("counts", *root_args)
    }
    assert row_counts == {
        "events": stored_count + actions["inserted"],
        "hero_stats": hero_count,
    }


def test_backfills_raw_files_into_conformed_table(run, tiny_tables, root, tmp_path):
    verdicts = run(
        "conform", "--root", root, "--log", f"{tiny_tables}/event_log.parquet"
    )
    assert "accepted" in {row["verdict"] for row in verdicts}
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "match_5.json").write_text(
        '{"match_id": 5,\n "players": [{"hero_id": 1}]}'
    )
    actions = run(
        "backfill", "--data", tiny_tables, "--root", root, "--raw", str(raw_dir)
    )
    assert actions == [{"action": "inserted", "count": 1}]


def test_daily_partitions_contain_all_current_events(spark, run, tiny_tables, root):
    partitions = run("daily", "--data", tiny_tables, "--root", root)
    current_events = Landing(spark, tiny_tables).current_events()
    assert (
        sum(partition["events"] for partition in partitions) == current_events.count()
    )


def test_stream_processes_available_files(run, tiny_tables, root, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(f"{tiny_tables}/match_documents.parquet", input_dir)
    stream_args = ("--input", str(input_dir), "--root", root, "--heroes", tiny_tables)
    streamed_rows = run("stream", "flatten", *stream_args)
    assert len(streamed_rows) == len(
        run("query", "flatten_matches", "--data", tiny_tables)
    )


def test_live_dashboard_accepts_lateness_option(run, tiny_tables, root, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(f"{tiny_tables}/player_events.parquet", input_dir)
    stream_args = ("--input", str(input_dir), "--root", root)
    dashboard_rows = run(
        "stream", "live-dashboard", *stream_args, "--lateness", "9 days"
    )
    assert sorted(dashboard_rows, key=str) == sorted(
        run("stream", "windows", *stream_args), key=str
    )
