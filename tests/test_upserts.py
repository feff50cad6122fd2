"""Tests for the shuffle volume and output file layout of large upserts."""

from matchlog.operators.latest import get_latest_events
from matchlog.queries import jobs
from matchlog.schemas import EVENT_COLUMNS
from matchlog.sources import tables
from matchlog.sources.serving import upsert_events
from tests.compare import assert_matches_reference_sql
from tests.rows import history, values
from tests.shuffles import shuffled_by_writes
from tests.test_merges import MATCH_IDS


def test_upsert_shuffles_new_events_once_without_shuffling_existing_rows(spark, root):
    base_rows = [
        {"match_id": match_id, "player_slot": slot}
        for slot in (None, 1)
        for match_id in MATCH_IDS
    ]
    events_df = history(
        spark, *base_rows, base_rows[0] | {"kills": 1}, base_rows[-1] | {"kills": 2}
    )
    for batch_filter in ("event_id <= 120", "event_id > 120"):
        with shuffled_by_writes() as shuffle_counts:
            table = upsert_events(events_df.filter(batch_filter), root)
        assert 120 <= shuffle_counts["kills"] <= 125
    assert values(table.read(), *EVENT_COLUMNS) == values(
        get_latest_events(events_df), *EVENT_COLUMNS
    )


def test_large_table_merge_path_matches_reference_sql(
    spark, unruly_tables, monkeypatch
):
    monkeypatch.setattr(tables, "_FEW_ROWS", 0)
    assert_matches_reference_sql(
        jobs.upsert_events(spark, unruly_tables), "upsert_events", unruly_tables
    )


def test_overwrite_compacts_small_files_instead_of_copying(spark, root):
    df = spark.range(0, 20, 1, 20)
    table = tables.Table(spark, root, tables.TableLayout(df.schema, "id div 100"))
    table.overwrite(df, ["0"])
    assert len(table.read().inputFiles()) == 20
    table.overwrite(spark.range(20, 21), ["0"], unmoved=table.read())
    assert len(table.read().inputFiles()) == 1
    assert values(table.read()) == values(spark.range(21))
