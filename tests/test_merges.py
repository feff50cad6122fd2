"""Test results and shuffle volume of merges into tables with many partitions."""

import pytest
from pyspark.sql.functions import broadcast, col

from matchlog import schemas
from matchlog.operators import sieve
from matchlog.plans.maintenance import backfill_events
from matchlog.sources.serving import upsert_events
from tests.rows import at, make_df, heroes, history, values
from tests.shuffles import shuffled_by_writes

# Ten synthetic matches in each of twelve partitions.
MATCH_IDS = [(i % 12 << 20) + i for i in range(120)]


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_bloom_filter_split_has_no_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = spark.range(-50, 50).selectExpr("nullif(id, 0) AS id")
    keys = df.filter("id IS NULL OR id % 5 = 0").select(col("id").cast("int"))
    candidates, unmatched = sieve.split_by_bloom_filter(df.union(df), keys.union(keys))
    assert values(candidates.union(unmatched)) == values(df.union(df))
    assert values(unmatched) and set(values(unmatched)).isdisjoint(values(keys))


def test_backfill_shuffles_only_matches_in_batch(spark, root, large_joins):
    stored = [
        {"match_id": match, "kills": 1, "timestamp": at(days=match % 2)}
        for match in MATCH_IDS
    ]
    table = upsert_events(history(spark, *stored), root)
    fetch = {"fetched_at": at(hours=1), "players": [{"hero_id": 1, "kills": 2}]}
    backfill_ids = [*MATCH_IDS[:12], 999]
    batch = [fetch | {"fetch_id": match, "match_id": match} for match in backfill_ids]
    documents = make_df(spark, schemas.MATCH_DOCUMENTS, batch)
    with shuffled_by_writes() as shuffled:
        backfill_events(table, documents, broadcast(heroes(spark)))
    expected_kills = dict.fromkeys(MATCH_IDS, 1) | dict.fromkeys(backfill_ids[::2], 2)
    assert values(table.read(), "match_id", "kills") == sorted(expected_kills.items())
    assert 0 < shuffled["kills"] <= 3 * len(batch)
