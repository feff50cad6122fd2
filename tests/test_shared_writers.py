"""Test shuffle volume and compression for writers that share the serving tables."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from matchlog.plans.maintenance import load_conformed
from matchlog.plans.stores import Stores
from matchlog.sources.serving import upsert_events
from matchlog.sources.tables import Table
from matchlog.streaming.ingest import EventUpsertJob
from matchlog.streaming.replay import ReplaySource, replay
from tests.rows import history, log, values
from tests.shuffles import shuffled_by_writes
from tests.test_merges import MATCH_IDS


def test_subsequent_writer_shuffles_only_replaced_rows(spark, root):
    path = Stores(root).events
    upsert_events(history(spark, *[{"match_id": match} for match in MATCH_IDS]), path)
    messages = log(
        spark, *[{"match_id": match, "player_slot": 0} for match in MATCH_IDS[:12]]
    )
    with shuffled_by_writes() as shuffled:
        load_conformed(messages, root)
    writers = dict.fromkeys(MATCH_IDS, "history") | dict.fromkeys(
        MATCH_IDS[:12], "conform"
    )
    assert values(Table(spark, path).read(), "match_id", "writer") == sorted(
        writers.items()
    )
    assert shuffled["kills"] == 3 * 12


def test_streamed_events_and_quarantined_records_use_zstd(spark, root):
    # The second record is deliberately malformed.
    source = ReplaySource(log(spark, {"match_id": 1}, "ping"), "log_offset")
    replay(partial(EventUpsertJob, spark, root), source, deliveries=1)
    footers = [pq.read_metadata(file) for file in Path(root).rglob("*.parquet")]
    codecs = [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ]
    assert codecs == ["ZSTD", "ZSTD"]
