"""Tests for shuffle volume when refreshing many daily partitions."""

from matchlog.operators.latest import get_latest_events
from matchlog.plans.daily import DailyEvents
from tests.rows import at, history, values
from tests.shuffles import shuffled_by_writes


def test_refresh_shuffles_new_events_once_without_shuffling_stored_events(
    spark, root, large_joins
):
    originals = [{"timestamp": at(days=i % 12)} for i in range(240)]
    refetched = [
        {"match_id": match_id, "timestamp": at(days=20)} for match_id in (1, 240)
    ]
    events = history(spark, *originals, *refetched)
    daily = DailyEvents(spark, root)
    for batch_filter in ("event_id <= 120", "event_id > 120"):
        with shuffled_by_writes() as shuffle_counts:
            daily.apply(events.filter(batch_filter))
        assert 120 <= shuffle_counts["kills"] <= 130
    assert values(daily.table.read().drop("event_date")) == values(
        get_latest_events(events)
    )
    assert values(daily.summary().selectExpr("sum(events)", "sum(moved_out)")) == [
        (240, 2)
    ]
