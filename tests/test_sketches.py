"""Test that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from matchlog.analytics import sketches
from matchlog.sources.landing import Landing
from tests.rows import records


@pytest.fixture(scope="module")
def events(spark, sample_tables, unruly_tables):
    sample = Landing(spark, sample_tables)
    edge_cases = Landing(spark, unruly_tables)
    return sample.player_events().unionByName(edge_cases.player_events())


@pytest.fixture(scope="module")
def rows(events):
    rows = records(events)
    for row in rows:
        row["day"] = day = row["timestamp"] and row["timestamp"].date()
        row["week"] = day and day - timedelta(days=day.weekday())
    return rows


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_hero_audience(events, rows):
    accounts = defaultdict(list)
    for row in rows:
        if row["hero_id"] and row["week"] and row["account_id"] is not None:
            for week in (row["week"], None):
                accounts[row["hero_id"], week].append(row["account_id"])
    estimates = sketches.hero_audience(
        sketches.hero_audience_sketches(events)
    ).collect()
    assert {
        (row.hero_id, row.week_start): (row.events, row.accounts) for row in estimates
    } == {key: (len(ids), approx_count(len(set(ids)))) for key, ids in accounts.items()}


def test_active_players(events, rows):
    activity = [
        (r["day"], r["account_id"])
        for r in rows
        if r["day"] and r["account_id"] is not None
    ]
    estimates = sketches.active_players(events).collect()
    assert {row.event_date: row.events for row in estimates} == Counter(
        day for day, _ in activity
    )
    for row in estimates:
        for window_days in (1, 7, 28):
            active = {
                account
                for day, account in activity
                if 0 <= (row.event_date - day).days < window_days
            }
            assert row[f"active_{window_days}d"] == approx_count(len(active))


def test_stat_quantiles(events, rows):
    groups = defaultdict(list)
    for row in rows:
        for metric in sketches.QUANTILE_METRICS:
            if row[metric] is not None and math.isfinite(row[metric]):
                groups[row["game_mode"], row["week"], metric].append(row[metric])
    estimates = sketches.stat_quantiles(events).collect()
    assert {tuple(row[:3]): row.samples for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for row in estimates:
        group = groups[row[:3]]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in group
            assert (
                sum(value < estimate for value in group)
                <= (quantile + 0.002) * len(group) + 1
            )
            assert (
                sum(value <= estimate for value in group)
                >= (quantile - 0.002) * len(group) - 1
            )


def test_most_active_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_id = "nullif(floor(pow(1e12, pmod(xxhash64(id), 1000000) / 1000000)), 2) AS account_id"
    events = spark.range(400_000, numPartitions=7).selectExpr(skewed_id)
    exact_counts = Counter(events.toArrow()["account_id"].drop_null().to_pylist())
    total = exact_counts.total()
    estimates = sketches.most_active_accounts(events).collect()
    assert {row.account_id for row in estimates} >= {
        a for a, n in exact_counts.items() if n >= total / 1000
    }
    for row in estimates:
        assert exact_counts[row.account_id] >= total / 2000
        assert abs(row.events - exact_counts[row.account_id]) <= total / 4000
        assert row.total_events == total
