"""Test hero lists, raw documents, snapshots, the archive and scratch tables on synthetic files."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from matchlog import schemas
from matchlog.operators.stats import hero_run_stats
from matchlog.sources import heroes, scratch, snapshots
from matchlog.sources.archive import Archive, archive_raw_matches
from matchlog.sources.documents import read_raw_matches
from matchlog.sources.landing import Landing
from tests.rows import at, make_df, history, values
from tests.unruly import write_tables

FALLBACK_HEROES = [{"pos": 0, "id": 4, "localized_name": "Spare"}]


def test_hero_dimension_ignores_fallback_and_keeps_last_catalog_name(spark, tmp_path):
    catalog = [
        {"id": 1, "localized_name": "Old"},
        {"id": 1, "localized_name": "New", "legs": 2},
    ]
    (tmp_path / "heroes.json").write_text(json.dumps(catalog, indent=2))
    dimension = heroes.load_hero_dimension(
        lambda: heroes.read_hero_list(spark, str(tmp_path / "heroes.json")),
        lambda: make_df(spark, schemas.HERO_LIST, FALLBACK_HEROES),
    )
    assert values(dimension) == [(1, "New")]


@pytest.mark.parametrize("fault", ["empty", "missing", "corrupt"])
def test_uses_fallback_when_catalog_is_unusable(spark, tmp_path, fault):
    write_tables(tmp_path, {"hero_fallback": FALLBACK_HEROES})
    catalog_path = tmp_path / "hero_catalog.parquet"
    if fault == "missing":
        catalog_path.unlink()
    elif fault == "corrupt":
        catalog_path.write_text("this is not a Parquet file")
    assert values(Landing(spark, str(tmp_path)).heroes()) == [(4, "Spare")]


def test_only_small_dimension_gets_broadcast_hint(spark, tiny_tables, monkeypatch):
    def has_broadcast_hint():
        plan = (
            Landing(spark, tiny_tables)
            .heroes()
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )
        return "broadcast" in plan

    assert has_broadcast_hint()
    monkeypatch.setattr(heroes, "MAX_BROADCAST_BYTES", 100)
    assert not has_broadcast_hint()


def test_reads_raw_matches_from_json_and_jsonl(spark, tmp_path):
    document = {
        "players": [7, {"kills": "x", "hero_id": 2}, None],
        "match_id": 1,
        "extra": {},
    }
    (tmp_path / "whole.json").write_text(json.dumps(document, indent=2))
    (tmp_path / "cut.json").write_text(json.dumps(document)[:-5])
    (tmp_path / "bulk.jsonl").write_text('{"match_id": 2}\n{"match_id": 3}\n')
    json_df = read_raw_matches(spark, f"{tmp_path}/*.json")
    assert values(json_df, "readable", "match_id", "players.hero_id") == [
        (False, None, None),
        (True, 1, [None, 2, None]),
    ]
    jsonl_df = read_raw_matches(spark, f"{tmp_path}/bulk.jsonl", one_per_file=False)
    assert values(jsonl_df, "match_id") == [(2,), (3,)]


def test_snapshot_round_trip_preserves_pick_order(spark, root):
    picks = [
        {"hero_id": hero, "timestamp": at(), "kills": 3} for hero in (5, None, None)
    ]
    stats = hero_run_stats(history(spark, *picks, {"run_id": 2, "hero_id": 6}))
    snapshots.export_hero_stats(stats, 1, root)
    snapshots.export_hero_stats(stats, 1, root)
    snapshots.export_hero_stats(stats, 3, root)
    elements = snapshots.explode_snapshots(snapshots.read_snapshot_files(spark, root))
    assert values(elements, "snapshot_id", "position", "hero_id", "verdict") == [
        (1, 0, None, "accepted"),
        (1, 1, 5, "accepted"),
    ]
    fields = schemas.HERO_RUN_STATS.names
    assert values(elements, *fields) == values(stats.filter("run_id = 1"), *fields)


def test_archiving_responses_is_idempotent(spark, unruly_tables, root):
    responses = Landing(spark, unruly_tables).match_responses()
    archive = Archive(spark, root)
    archive_raw_matches(responses, archive)
    before = values(archive.read())
    archive_raw_matches(responses.filter("response_id < 30"), archive)
    assert values(Archive(spark, root).read()) == before


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(scratch.CHECKPOINT_SETTING) in file
        for file in materialized.inputFiles()
    )
    assert materialized.count() == 3


def test_materialize_deletes_replaced_state_only_for_scratch_tables(spark, root):
    spark.range(3).write.parquet(root)
    source_df = spark.read.parquet(root)
    first = scratch.materialize(source_df, "state", replaces=source_df)
    first_file = Path(urlparse(first.inputFiles()[0]).path)
    second = scratch.materialize(first, "state", replaces=first)
    assert (source_df.count(), first_file.exists(), second.count()) == (3, False, 3)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        applicationId="app-1", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "numbers"
        )
