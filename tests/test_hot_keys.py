"""Tests that skew-handling operators split hot keys and still return exact results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, spark_partition_id

from matchlog.graph.defeats import (
    LargeMatchDefeats,
    account_records,
    defeat_edges,
    match_outcomes,
)
from matchlog.operators.batches import split_ordered_batches
from matchlog.operators.encounters import repeated_encounters
from matchlog.operators.rosters import is_colocated
from matchlog.operators.skew import HOT_KEY_SETTING, block_join
from matchlog.operators.timeline import Timeline
from matchlog.queries import all_queries
from matchlog.schemas import TIMESTAMP, LONG, struct
from matchlog.sources.landing import Landing
from tests.compare import assert_matches_reference_sql
from tests.rows import at, make_df, values
from tests.unruly import write_tables


def test_sliced_timeline_matches_sequential_scan(spark, hot_keys):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice([1, 1, 1, rng.randrange(50)]),
            "time": rng.randrange(3),
            "id": row_id,
        }
        | {
            "value": rng.choice([None, rng.randrange(-9, 900)]),
            "kind": rng.randrange(3),
        }
        for row_id in range(2000)
    ]
    schema = struct(key=LONG, time=LONG, id=LONG, value=LONG, kind=LONG)
    timeline = Timeline.of(make_df(spark, schema, rows), ["key"], ["time", "id"])
    max_slice_size = (
        timeline._rows.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < len(rows) / 8

    result = (
        timeline.look_back(40, lambda window: {"far": lag("id", 40).over(window)})
        .sum_before(total=col("value"))
        .sum_before(within=["kind"], alike=lit(1))
        .max_before(best=col("value"))
    )
    expected, rows_by_key = [], {}
    for row in sorted(rows, key=lambda row: (row["time"], row["id"])):
        preceding = rows_by_key.setdefault(row["key"], [])
        non_null = [prev["value"] for prev in preceding if prev["value"] is not None]
        same_kind_count = sum(prev["kind"] == row["kind"] for prev in preceding)
        lag_id = preceding[-40]["id"] if len(preceding) >= 40 else None
        expected.append(
            (
                row["id"],
                lag_id,
                sum(non_null),
                same_kind_count,
                max(non_null, default=None),
            )
        )
        preceding.append(row)
    assert values(result.rows, "id", "far", "total", "alike", "best") == sorted(
        expected
    )


@pytest.mark.parametrize("min_matches", [2, 3])
def test_finds_all_repeated_encounters_in_large_matches(spark, min_matches):
    rng = random.Random(min_matches)
    rosters = [range(400)] + [
        rng.sample(range(30), rng.choice([3, 8])) for _ in range(25)
    ]
    members = [
        {"match_id": match_id, "account_id": account_id}
        for match_id, roster in enumerate(rosters)
        for account_id in roster
    ]
    df = make_df(spark, struct(match_id=LONG, account_id=LONG), members)
    encounters = repeated_encounters(df, min_matches, crowd=5)
    actual_counts = Counter(
        values(encounters.selectExpr("a.account_id AS low", "b.account_id AS high"))
    )
    all_pair_counts = Counter(
        pair for roster in rosters for pair in combinations(sorted(roster), 2)
    )

    def filter_repeated(counts):
        return {pair: count for pair, count in counts.items() if count >= min_matches}

    assert filter_repeated(actual_counts) == filter_repeated(all_pair_counts)
    assert actual_counts.total() < all_pair_counts.total() / 50


@pytest.mark.parametrize("days", [[], [1] * 9, [0, 1, 1, 1, 2, 3, 5, 8, 13]])
def test_batches_contain_each_row_exactly_once_in_order(spark, days):
    df = make_df(
        spark, struct(time=TIMESTAMP), [{"time": at(days=day)} for day in days]
    )
    batches = split_ordered_batches(df, "time")
    assert [row for batch in batches for row in values(batch)] == values(df)


def test_block_join_distributes_hot_key_across_partitions(spark):
    hot_key_df = spark.range(600).selectExpr("1 AS match_id", "600 AS roster", "id")
    pairs = block_join(
        hot_key_df, hot_key_df.withColumnRenamed("id", "other"), "match_id", "roster"
    )
    partition_sizes = [
        count for _, count in values(pairs.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == pairs.distinct().count() == 600**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write skewed tables with a 3,000-slot match and three large, near-identical rosters."""
    rng, rows = random.Random(1), []
    rosters = [range(1000, 4000), range(200), range(200), range(5, 205)]
    for match_id, roster in enumerate(
        rosters + [rng.sample(range(300), 10) for _ in range(30)]
    ):
        for slot, account_id in enumerate(
            rng.sample(roster, len(roster)), 128 - len(roster) // 2
        ):
            row = {
                "event_id": len(rows),
                "run_id": 1,
                "match_id": match_id,
                "player_slot": slot,
            }
            row |= {
                "account_id": account_id,
                "timestamp": at(days=match_id),
                "radiant_win": True,
            }
            rows.append(
                row
                | {"result": "WIN" if slot < 128 else "LOSS", "kills": rng.randrange(9)}
            )
    data_dir = tmp_path_factory.mktemp("crowded")
    write_tables(data_dir, {"player_events": rows})
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        "frequent_teammates",
        "teammate_components",
        "player_match_contribution",
        "match_integrity_audit",
    ],
)
def test_queries_match_reference_sql_on_skewed_data(spark, crowded_tables, query):
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "500")
    assert not is_colocated(Landing(session, crowded_tables).current_rosters())
    assert_matches_reference_sql(
        all_queries()[query](session, crowded_tables), query, crowded_tables
    )


def test_grouped_opponent_counts_match_pairwise_enumeration(spark, crowded_tables):
    events = Landing(spark, crowded_tables).current_events()
    edges = defeat_edges(match_outcomes(events.filter("match_id > 3"), "account_id"))
    expected_df = account_records(
        defeat_edges(match_outcomes(events.filter("match_id > 0"), "account_id"))
    )
    large_match_defeats = LargeMatchDefeats(events.filter("match_id BETWEEN 1 AND 3"))
    assert values(large_match_defeats.account_records(edges)) == values(expected_df)
