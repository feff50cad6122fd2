"""Tests for table storage: atomic commits, upserts, deletes and preservation of unaffected data."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from matchlog.plans.retention import clear_superseded, list_superseded_folders
from matchlog.queries.jobs import FILE_SINKS
from matchlog.schemas import LONG, STRING, struct
from matchlog.sources import files, serving
from matchlog.sources.files import Folder
from matchlog.sources.outputs import Sink, write_table
from matchlog.sources.tables import BatchId, KeyedTable, TableLayout, Table
from tests.rows import make_df, history, values

SCHEMA = struct(id=LONG, version=LONG, note=STRING)
LAYOUT = TableLayout(SCHEMA, partition_by="id div 10", keys=["id"], order=["version"])


@pytest.fixture
def rows(spark):
    return lambda *rows: make_df(
        spark, SCHEMA, [dict(zip(SCHEMA.names, row)) for row in rows]
    )


@pytest.fixture
def table(spark, root, rows):
    table = KeyedTable(spark, root, LAYOUT)
    table.upsert(
        rows((1, 1, "first"), (1, 2, "second"), (11, 5, "other"), (None, 1, "no id"))
    )
    return table


def test_missing_table_opens_empty_only_with_layout(spark, root):
    assert KeyedTable(spark, root, LAYOUT).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, root)


def test_table_rejects_schema_mismatch(spark, root, table):
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, root, TableLayout(struct(id=STRING)))


def test_upsert_replaces_entire_row_with_highest_version(spark, root, table, rows):
    for _ in range(2):
        table.upsert(rows((1, 3, None), (11, 4, "late"), (None, 2, "still no id")))
    expected = [(None, 2, "still no id"), (1, 3, None), (11, 5, "other")]
    assert values(KeyedTable(spark, root).read()) == expected


def test_upsert_rewrites_only_affected_partitions(table, rows):
    unaffected_folders = table.folders(["1", "null"])
    superseded_folders = table.folders(["0"])
    assert table.upsert(rows((2, 1, "new"), (1, 2, "a tie"))) == {"0"}
    assert (table.folders(["1", "null"]), table.unused_folders()) == (
        unaffected_folders,
        superseded_folders,
    )
    assert values(table.read(["0"])) == [(1, 2, "a tie"), (2, 1, "new")]


def test_compaction_merges_fragmented_partitions(spark, root, rows):
    table = Table(spark, root, LAYOUT)
    for batch_df in (rows((1, 1, "a"), (11, 1, "b")), rows((2, 1, "c"))):
        table.append(batch_df)
    rows_before = values(table.read())
    unaffected_folders = table.folders(["1"])
    table.compact(max_folders=1)
    assert (len(table.folders(["0"])), table.folders(["1"])) == (1, unaffected_folders)
    assert values(table.read()) == rows_before


def test_compaction_rewrites_rows_once_and_preserves_batch_progress(spark, root, rows):
    table = Table(spark, root, LAYOUT)
    folders_by_batch = []
    for batch_number in range(4):
        table.append(rows((batch_number, 1, "a")), BatchId("writer", batch_number))
        table.compact(max_folders=1)
        folders_by_batch.append(table.folders())
    assert (
        len(folders_by_batch[3]) == 2 and folders_by_batch[3][:1] == folders_by_batch[1]
    )
    assert len(table.unused_folders()) == 4 and clear_superseded(spark, root) == []
    reopened_table = Table(spark, root)
    assert reopened_table.has_applied(BatchId("writer", 3))
    assert values(reopened_table.read()) == [
        (batch_number, 1, "a") for batch_number in range(4)
    ]


def test_open_recovers_from_stale_pointer_without_listing_commits(
    spark, root, table, rows, monkeypatch
):
    table.upsert(rows((2, 1, "last")))
    Folder(spark, root).write_text("latest", "1")
    monkeypatch.delattr(Folder, "names")
    assert Table(spark, root).version == 2
    # Write the file directly to deliberately cause a checksum mismatch.
    Path(root, "latest").write_text("0")
    assert Table(spark, root).version == 2


def test_cleanup_removes_only_superseded_folders_from_current_run(
    spark, root, rows, monkeypatch
):
    def write_version(version):
        KeyedTable(spark, f"{root}/a/keyed", LAYOUT).upsert(rows((1, version, "keyed")))
        return write_table(rows((1, version, "plain")), f"{root}/b", "plain")

    with monkeypatch.context() as patch:
        patch.setattr(files, "_THIS_RUN", "earlier")
        write_version(1)
    write_version(2)
    plain_df = write_version(3)
    assert len(list_superseded_folders(spark, root)) == 4
    remaining_folders = clear_superseded(spark, root)
    assert ["earlier" in path for path in remaining_folders] == [True, True]
    assert list_superseded_folders(spark, root) == remaining_folders
    keyed_df = Table(spark, f"{root}/a/keyed").read()
    assert values(keyed_df.union(plain_df)) == [(1, 3, "keyed"), (1, 3, "plain")]


def test_batch_replay_is_idempotent(spark, root, rows):
    layout = TableLayout(
        struct(id=LONG, version=LONG), keys=["id"], totals={"version": "sum(version)"}
    )
    for batch_number in (0, 0, 1, 0):
        KeyedTable(spark, root, layout).upsert(
            rows((1, 5)), BatchId("writer", batch_number)
        )
    assert values(KeyedTable(spark, root).read()) == [(1, 10)]


def test_failed_write_leaves_table_unchanged(spark, root, table):
    rows_before = values(table.read())
    failing_df = table.read().withColumn(
        "note", expr("if(id = 11, raise_error('stop'), 'new')")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(failing_df)
    assert values(KeyedTable(spark, root).read()) == rows_before


def test_stale_writer_fails_on_commit_conflict(spark, root, table, rows):
    stale_table = KeyedTable(spark, root)
    table.upsert(rows((2, 1, "kept")))
    with pytest.raises(FileExistsError):
        stale_table.upsert(rows((3, 1, "refused")))


def test_overwrite_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="not being replaced"):
        table.overwrite(rows((11, 9, "stray")), ["0"])


def test_delete_keeps_nulls_and_does_not_restore_older_versions(table, rows):
    table.upsert(rows((1, 3, "doomed"), (2, 1, None)))
    unaffected_folders = table.folders(["1"])
    assert serving.delete_where(table, col("note") == "doomed") == 1
    assert serving.delete_where(table, col("note") == "doomed") == 0
    assert values(table.read(), "id") == [(None,), (2,), (11,)]
    assert table.folders(["1"]) == unaffected_folders


def test_document_ids_depend_on_available_columns(spark):
    events_df = history(spark, {"match_id": None, "hero_id": 7}, {"player_slot": None})
    assert values(serving.add_document_ids(events_df), "doc_id") == [
        ("2_None",),
        ("None_0",),
    ]
    stats_df = events_df.select("hero_id")
    assert values(serving.add_document_ids(stats_df), "doc_id") == [
        ("hero_7",),
        ("hero_None",),
    ]
    assert (
        len(set(values(serving.add_document_ids(events_df.select("kills")), "doc_id")))
        == 2
    )


def test_upsert_counts_rejected_events_and_stores_valid_ones(spark, root):
    events_df = history(spark, {}, {}).withColumn(
        "kills", expr("if(event_id = 1, '3', 'many')")
    )
    table = serving.upsert_events(events_df, root)
    assert (values(table.read(), "kills"), table.progress["rejected_rows"]) == (
        [(3,)],
        1,
    )
    counts_df = serving.count_table_rows(
        spark, {"events": root, "absent": f"{root}/nowhere"}
    )
    assert values(counts_df) == [("absent", 0), ("events", 1)]


def test_different_writer_replaces_row_regardless_of_version(spark, root):
    def upsert_and_read(writer, event_id):
        events_df = history(spark, {"event_id": event_id, "kills": event_id})
        return values(
            serving.upsert_events(events_df, root, writer=writer).read(),
            "writer",
            "kills",
        )

    assert upsert_and_read("one", 9) == upsert_and_read("one", 5) == [("one", 9)]
    assert (upsert_and_read("two", 3), upsert_and_read("one", 1)) == (
        [("two", 3)],
        [("one", 1)],
    )


def publish(spark, sink, *rows):
    stats_df = spark.createDataFrame(
        rows, "hero_id INT, hero_name STRING, total_picks BIGINT"
    )
    return serving.publish_stats(stats_df, sink)


def test_publish_overwrites_previous_output(spark, root):
    publish(spark, Sink(root), (9, "Gone", 1))
    rows = [(1, None, 5), (1, "B", 5), (1, "A", 2), (None, "C", 8)]
    published_df, rejected_count = publish(spark, Sink(root), *rows)
    assert (values(published_df), rejected_count) == ([(1, "B", 5, 2)], 1)


@pytest.mark.parametrize("kind", FILE_SINKS)
def test_hero_names_round_trip_through_file_sinks(spark, root, kind):
    names = [
        None,
        "",
        " ",
        "null",
        '""',
        ' a|"b"\\ ',
        "\\N",
        "#x",
        "one\r\ntwo\n",
        "é\U0001f600\t",
    ]
    sink = Sink(root, kind, FILE_SINKS[kind])
    published_df, _ = publish(
        spark, sink, *[(hero_id, name, 1) for hero_id, name in enumerate(names)]
    )
    assert values(published_df, "hero_id", "hero_name") == list(enumerate(names))


def test_failed_publish_raises_and_preserves_previous_output(spark, root):
    publish(spark, Sink(root), (1, "Kept", 1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        publish(
            spark, Sink(root, options={"compression": "unheard-of"}), (2, "Lost", 1)
        )
    assert values(spark.read.parquet(root), "hero_name") == [("Kept",)]
