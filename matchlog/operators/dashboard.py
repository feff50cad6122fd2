"""Aggregations for the dashboard panels, computed from the keyed event table.

Panels group heroes by name, so heroes with the same name are merged. Null terms are excluded.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, floor, least, lit, when

from matchlog.functions.game import LOSS, WIN, count_wins
from matchlog.functions.rounding import is_finite
from matchlog.operators.latest import filter_not_null, top_overall, top_per_key
from matchlog.operators.stats import side_wins

# The number of buckets that each panel shows.
TOP_N_HEROES = 20
TOP_N_TEAMS = 2
TOP_N_RESULTS = 3


def filter_events(
    events: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    **terms: object,
) -> DataFrame:
    """Return the events in ``[start, end)`` that match all terms exactly.

    A term maps a column to one value or a collection of allowed values, as in
    ``team="Dire", game_mode=[1, 7]``. Events with a null timestamp are always excluded.
    """
    predicate = col("timestamp").isNotNull()
    if start:
        predicate &= col("timestamp") >= start
    if end:
        predicate &= col("timestamp") < end
    for column, value in terms.items():
        is_collection = isinstance(value, Collection) and not isinstance(value, str)
        predicate &= col(column).isin(list(value) if is_collection else [value])
    return events.filter(predicate)


def _share_within_parent(count_col: str, *parent_cols: str) -> Column:
    """Compute each bucket's share among the few displayed buckets with the same parent."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*parent_cols))


def hero_pick_counts(events: DataFrame, n: int = TOP_N_HEROES) -> DataFrame:
    """Return the ``n`` most frequent hero names with their event counts."""
    counts = (
        filter_not_null(events, "hero_name")
        .groupBy("hero_name")
        .agg(count("*").alias("events"))
    )
    return top_overall(counts, [desc("events"), "hero_name"], n)


def hero_pick_share(events: DataFrame, n: int = TOP_N_HEROES) -> DataFrame:
    """Return ``hero_pick_counts`` with each hero's share of the top ``n`` (no "other" bucket)."""
    return hero_pick_counts(events, n).withColumn(
        "share", _share_within_parent("events")
    )


def explode_panel_buckets(df: DataFrame, *panels: str) -> DataFrame:
    """Explode each row into one row per bucket (``panel``, ``parent``, ``term``) it belongs to."""
    parent_and_term = {
        "hero": "'', hero_name",
        "team": "'', team",
        "team_result": "team, result",
    }
    stack_args = ", ".join(f"'{panel}', {parent_and_term[panel]}" for panel in panels)
    buckets = df.selectExpr(
        "*", f"stack({len(panels)}, {stack_args}) AS (panel, parent, term)"
    )
    return filter_not_null(buckets, "parent", "term")


def _aggregate_panels(events: DataFrame, *panels: str) -> DataFrame:
    """Compute the displayed buckets of the given panels in a single pass over the events."""
    keys = ["panel", "parent"]
    grouped = explode_panel_buckets(events, *panels).groupBy(*keys, "term")
    ranked = top_per_key(
        grouped.agg(count("*").alias("events")),
        keys,
        [desc("events"), "term"],
        TOP_N_HEROES,
    )
    is_team = col("panel") == "team"
    is_result = col("panel") == "team_result"
    limit = (
        when(is_team, TOP_N_TEAMS)
        .when(is_result, TOP_N_RESULTS)
        .otherwise(TOP_N_HEROES)
    )
    team = when(is_team, col("term")).when(is_result, col("parent"))
    return (
        ranked.filter(col("place") <= limit)
        .withColumn("share", _share_within_parent("events", *keys))
        .withColumn("team_shown", F.max(is_team).over(Window.partitionBy(team)))
        .filter(~is_result | col("team_shown"))
        .select(*keys, "term", "place", "events", "share")
    )


def team_result_breakdown(events: DataFrame) -> DataFrame:
    """Count player events by team and result, for the most frequent teams and results."""
    results = _aggregate_panels(events, "team", "team_result").filter(
        col("panel") == "team_result"
    )
    return results.drop("panel").withColumnsRenamed(
        {"parent": "team", "term": "result"}
    )


def dashboard(
    events: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    **terms: object,
) -> DataFrame:
    """Compute the buckets of all dashboard panels under one shared filter.

    Panel ``hero`` holds the top heroes, ``team`` the top teams, and ``team_result`` the top
    results within each of those teams, with the team as ``parent``.
    """
    return _aggregate_panels(
        filter_events(events, start, end, **terms), "hero", "team", "team_result"
    )


def hero_win_rates(
    events: DataFrame, min_picks: int = 20, n: int = TOP_N_HEROES
) -> DataFrame:
    """Return the top ``n`` heroes by win percentage, requiring at least ``min_picks`` picks."""
    rates = (
        filter_not_null(events, "hero_name")
        .groupBy("hero_name")
        .agg(count("*").alias("picks"), count_wins().alias("wins"))
        .filter(col("picks") >= min_picks)
        .withColumn("win_rate", expr("100 * wins / picks"))
    )
    return top_overall(rates, [desc("win_rate"), desc("picks"), "hero_name"], n)


def kda_distribution(
    events: DataFrame, width: int = 1, last_bucket: int = 50
) -> DataFrame:
    """Build a histogram of the kill-death-assist ratio, with wins and cumulative shares.

    Each bucket is labeled with its lower bound, and the last one is open-ended.
    """
    bucket = floor(least("kda", lit(last_bucket)) / width) * width
    counts = (
        events.filter(is_finite("kda") & (col("kda") >= 0))
        .groupBy(bucket.cast("int").alias("bucket"))
        .agg(count("*").alias("events"), count_wins().alias("wins"))
    )
    total = F.sum("events").over(Window.partitionBy())
    running_total = F.sum("events").over(Window.orderBy("bucket"))
    return counts.withColumns(
        {"share": col("events") / total, "cumulative_share": running_total / total}
    )


def gpm_xpm_profile(events: DataFrame) -> DataFrame:
    """Compute each hero's mean gold and experience per minute: overall, in wins and in losses."""
    result = col("result")
    conditions = {"avg": lit(True), "win": result == WIN, "loss": result == LOSS}
    means = [
        avg(when(condition, col(metric))).alias(f"{prefix}_{metric}")
        for prefix, condition in conditions.items()
        for metric in ("gpm", "xpm")
    ]
    by_hero = filter_not_null(events, "hero_name").groupBy("hero_name")
    return by_hero.agg(count("*").alias("events"), *means)


def match_duration_histogram(matches: DataFrame, width: int = 300) -> DataFrame:
    """Build a histogram of match durations in ``width``-second buckets, with each side's wins."""
    duration = col("duration")
    return (
        matches.filter(duration >= 0)
        .groupBy((duration - duration % width).alias("bucket_start"))
        .agg(count("*").alias("matches"), *side_wins())
        .withColumn("share", _share_within_parent("matches"))
    )
