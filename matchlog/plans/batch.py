"""The batch layer: recompute all statistics from the full event log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from matchlog.operators.latest import latest
from matchlog.operators.stats import (
    hero_stats,
    match_trends,
    player_performance,
    row_count,
)
from matchlog.plans.stores import Stores
from matchlog.schemas import EVENT_KEY, LOG_ORDER
from matchlog.session import run_concurrently
from matchlog.sources.event_log import decode_events
from matchlog.sources.outputs import Sink, write_table
from matchlog.sources.serving import publish_stats

# Maps each warehouse table to the summary column that holds its row count.
WAREHOUSE_TABLES = {
    "match_events": "total_events",
    "hero_stats": "unique_heroes",
    "player_performance": "unique_players",
}


def build_warehouse(
    events: DataFrame, root: str, as_of: datetime | None = None
) -> dict[str, DataFrame]:
    """Overwrite the event and statistics tables, and return them as read back from storage.

    Each is a plain Parquet folder at a fixed path. Tables registered in this session reflect the
    new build immediately; other Spark sessions need ``REFRESH TABLE``, as with any external table.
    """
    warehouse = Stores(root).warehouse
    stored_events = write_table(events, warehouse, "match_events")
    heroes, players = run_concurrently(
        events.sparkSession,
        lambda: write_table(hero_stats(stored_events, as_of), warehouse, "hero_stats"),
        lambda: write_table(
            player_performance(stored_events), warehouse, "player_performance"
        ),
    )
    events.sparkSession._jsparkSession.sessionState().catalog().invalidateAllCachedTables()
    return {
        "match_events": stored_events,
        "hero_stats": heroes,
        "player_performance": players,
    }


def run_batch(
    log: DataFrame, root: str, dedupe: bool = False, as_of: datetime | None = None
) -> DataFrame:
    """Decode the log once, rebuild the warehouse from it and publish the hero statistics.

    All records are counted, including replayed and malformed ones, unless ``dedupe`` is set to keep
    only the latest per match and slot. Returns one row of totals and match trends. An empty log
    writes nothing and returns an empty DataFrame. A failed write raises.
    """
    events = decode_events(log)
    if dedupe:
        events = latest(events, EVENT_KEY, LOG_ORDER)
    if log.isEmpty():
        zero_counts = [
            lit(0).cast("long").alias(column) for column in WAREHOUSE_TABLES.values()
        ]
        return match_trends(events, LOG_ORDER).select(*zero_counts, "*").limit(0)
    stores = Stores(root)
    tables = build_warehouse(events, root, as_of)
    trends = match_trends(tables["match_events"], LOG_ORDER)
    stored_trends, _ = run_concurrently(
        log.sparkSession,
        lambda: write_table(trends, stores.warehouse, "match_trends"),
        lambda: publish_stats(
            tables["hero_stats"], Sink(f"{stores.published}/hero_stats")
        ),
    )
    row_counts = [
        row_count(tables[name]).alias(column)
        for name, column in WAREHOUSE_TABLES.items()
    ]
    return stored_trends.select(*row_counts, "*")
