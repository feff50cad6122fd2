"""Hero, player and match statistics.

Every metric is derived from sums and counts, which Spark partially aggregates before the shuffle,
so hot keys such as a popular hero or anonymous players cost no more than any other key. Replayed
events are not deduplicated here: apply ``get_latest_events`` first to count each event once.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    desc,
    expr,
    lit,
    max_by,
    row_number,
    struct,
)

from matchlog.functions.game import count_wins
from matchlog.functions.rounding import to_hundredths, round_half_even, rounded_ratio
from matchlog.operators.latest import latest, filter_not_null
from matchlog.schemas import HERO_RUN_STATS

HERO_KEY = ("hero_id", "hero_name")
PLAYER_KEY = ("account_id", "player_name")
MATCH_HEADER = ("duration", "radiant_win", "radiant_score", "dire_score")

# The metrics that each table averages.
KDA_COMPONENTS = ("kills", "deaths", "assists")
PLAYER_METRICS = (*KDA_COMPONENTS, "kda", "gpm", "xpm")
RUN_METRICS = (*PLAYER_METRICS, "hero_damage", "duration")
HERO_METRICS = (*PLAYER_METRICS, "hero_damage", "tower_damage", "last_hits", "duration")


def _scale_factor(metric: str) -> int:
    """Return a metric's fixed-point scale: ``kda`` is summed in hundredths to keep it exact."""
    return 100 if metric == "kda" else 1


def _aggregate_totals(
    events: DataFrame, keys: Sequence[str], metrics: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``games``, ``wins`` and, for each metric x, ``sum_x`` and ``count_x`` by key."""
    metric_aggs = [
        expr(f"{fn}({x}) AS {fn}_{x}") for x in metrics for fn in ("sum", "count")
    ]
    return (
        events.withColumn("kda", to_hundredths("kda"))
        .groupBy(*keys)
        .agg(
            count("*").alias("games"),
            count_wins().alias("wins"),
            *metric_aggs,
            *extra_aggs,
        )
    )


def _mean_columns(metrics: Sequence[str]) -> list[Column]:
    return [
        rounded_ratio(f"sum_{x}", f"count_{x} * {_scale_factor(x)}").alias(f"avg_{x}")
        for x in metrics
    ]


def _win_rate() -> Column:
    return rounded_ratio("100 * wins", "games").alias("win_rate")


def hero_stats(events: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute picks, wins, win rate and mean metrics per hero id and name, to two decimals.

    Unknown results count as picks, so they lower the win rate. ``timestamp`` is ``as_of``, which
    defaults to the time of the run.
    """
    return _aggregate_totals(events, HERO_KEY, HERO_METRICS).select(
        *HERO_KEY,
        col("games").alias("total_picks"),
        col("wins").alias("total_wins"),
        *_mean_columns(HERO_METRICS),
        _win_rate(),
        (lit(as_of) if as_of else current_timestamp()).alias("timestamp"),
    )


def player_performance(events: DataFrame) -> DataFrame:
    """Compute games, wins, totals and mean metrics per account and name, to two decimals.

    Anonymous players form one group, and a renamed account has one row per name.
    """
    return _aggregate_totals(events, PLAYER_KEY, PLAYER_METRICS).select(
        *PLAYER_KEY,
        col("games").alias("games_played"),
        "wins",
        *_mean_columns(PLAYER_METRICS),
        *[col(f"sum_{x}").alias(f"total_{x}") for x in KDA_COMPONENTS],
        _win_rate(),
    )


def hero_run_stats(
    events: DataFrame, order: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Compute the speed layer's hero statistics separately for each ``run_id``.

    Null metrics count as 0, and ``timestamp`` is the run's latest. ``place`` ranks a run's heroes
    by picks, breaking ties by first appearance according to the ``order`` columns.
    """
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    totals = _aggregate_totals(
        events,
        ["run_id", *HERO_KEY],
        RUN_METRICS,
        F.min(sort_key).alias("first_seen"),
        F.max("timestamp").alias("last_at"),
    )
    window = Window.partitionBy("run_id").orderBy(desc("games"), "first_seen")
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unrounded = {"win_rate": expr("wins / games * 100")} | {
        f"avg_{x}": expr(f"coalesce(sum_{x}, 0) / {_scale_factor(x)} / games")
        for x in RUN_METRICS
    }
    run_cols = {
        "place": row_number().over(window),
        "timestamp": F.max("last_at").over(full_frame),
    }
    return (
        totals.withColumns(run_cols | unrounded)
        .withColumns({name: round_half_even(name) for name in unrounded})
        .withColumnsRenamed({"games": "total_picks", "wins": "total_wins"})
        .select("run_id", "place", *HERO_RUN_STATS.names)
    )


def distinct_matches(events: DataFrame) -> DataFrame:
    """Return one row per match with the header of its latest event.

    ``event_rows`` counts the match's events and ``versions`` counts their distinct headers.
    """
    headers = events.groupBy("match_id", *MATCH_HEADER).agg(
        count("*").alias("event_rows"), F.max("event_id").alias("event_id")
    )
    return headers.groupBy("match_id").agg(
        *[max_by(name, "event_id").alias(name) for name in MATCH_HEADER],
        F.sum("event_rows").alias("event_rows"),
        count("*").alias("versions"),
    )


def side_wins() -> list[Column]:
    """Return aggregates that count each side's match wins. A null winner counts for neither."""
    return [
        count_if(col("radiant_win")).alias("radiant_wins"),
        count_if(~col("radiant_win")).alias("dire_wins"),
    ]


def summarize_matches(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate count, duration, wins and scores per ``by`` group. Expects one row per match."""

    def rounded_mean(metric: str, decimals: int) -> Column:
        return rounded_ratio(f"sum({metric})", f"count({metric})", decimals)

    return matches.groupBy(*by).agg(
        count("*").alias("total_matches"),
        rounded_mean("duration", 0).alias("avg_duration_seconds"),
        *side_wins(),
        rounded_mean("radiant_score", 2).alias("avg_radiant_score"),
        rounded_mean("dire_score", 2).alias("avg_dire_score"),
        F.max("duration").alias("longest_match"),
        F.min("duration").alias("shortest_match"),
    )


def match_trends(events: DataFrame, order: Sequence[str] = ("event_id",)) -> DataFrame:
    """Summarize all matches in one row, using each match's latest event by ``order``.

    Events with a null match id count as one match.
    """
    return summarize_matches(latest(events, ["match_id"], order))


def avg_event_duration(events: DataFrame) -> DataFrame:
    """Average the duration over events with a match id, which weights it by players and fetches."""
    return filter_not_null(events, "match_id").agg(
        avg("duration").alias("avg_duration")
    )


def run_summary(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Count documents (even without events), events, and distinct hero and player keys."""
    return events.agg(
        count("*").alias("total_events"),
        count_distinct(struct(*HERO_KEY)).alias("unique_heroes"),
        count_distinct(struct(*PLAYER_KEY)).alias("unique_players"),
    ).select(row_count(matches).alias("total_matches"), "*")


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(count("*")).scalar()
