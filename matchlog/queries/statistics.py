"""Queries for core statistics, rankings and dashboard panels."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from matchlog.operators import dashboard, rankings, stats
from matchlog.operators.latest import (
    get_latest_matches,
    get_latest_events,
    drop_superseded_events,
)
from matchlog.sources.landing import Landing
from matchlog.sources.scratch import materialize, new_scratch_path
from matchlog.sources.snapshots import hero_snapshots

REPORT_TIME = datetime(2025, 5, 1, tzinfo=UTC)

# Filters and output columns for the ``filter_events`` drill-down.
SEARCH_START = datetime(2025, 3, 10, tzinfo=UTC)
SEARCH_END = datetime(2025, 4, 21, tzinfo=UTC)
SEARCH_TERMS = {"game_mode": [1, 7], "team": "Dire", "result": ["WIN", "UNKNOWN"]}
SEARCH_COLUMNS = (
    "event_id",
    "timestamp",
    "match_id",
    "player_slot",
    "game_mode",
    "account_id",
    "player_name",
    "hero_name",
    "team",
    "result",
    *stats.KDA_COMPONENTS,
)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).player_events()


def _read_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_events(_history(spark, data_dir))


def hero_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return picks, wins, win rate and average performance metrics per hero."""
    return stats.hero_stats(_history(spark, data_dir), REPORT_TIME)


def hero_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hero statistics per collector run and save one snapshot per run."""
    run_stats = materialize(
        stats.hero_run_stats(_history(spark, data_dir)), "run-stats"
    )
    hero_snapshots(run_stats).write.parquet(new_scratch_path(spark, "snapshots"))
    return run_stats


def player_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games, wins, totals and average performance metrics per player."""
    return stats.player_performance(_history(spark, data_dir))


def distinct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match, reporting conflicting values among its events."""
    return stats.distinct_matches(_history(spark, data_dir))


def match_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize match count, duration, winners and scores across all matches."""
    return stats.match_trends(_history(spark, data_dir))


def avg_event_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match duration averaged over player events."""
    return stats.avg_event_duration(_history(spark, data_dir))


def top_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-picked heroes with their win rates."""
    return rankings.top_heroes(hero_stats(spark, data_dir))


def top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten players with the highest average kill-death-assist ratio."""
    return rankings.top_players(player_performance(spark, data_dir))


def hero_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-picked heroes in each collector run."""
    return rankings.hero_leaderboard(stats.hero_run_stats(_history(spark, data_dir)))


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events by time range and exact-match terms, excluding superseded versions."""
    history = _history(spark, data_dir)
    filtered_events = dashboard.filter_events(
        history, SEARCH_START, SEARCH_END, **SEARCH_TERMS
    )
    return drop_superseded_events(filtered_events, history).select(*SEARCH_COLUMNS)


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets of every dashboard panel over the full time range."""
    return dashboard.dashboard(_read_latest_events(spark, data_dir))


def hero_pick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pick counts for the twenty most-picked hero names."""
    return dashboard.hero_pick_counts(_read_latest_events(spark, data_dir))


def hero_pick_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most-picked hero names, each with its share of their combined picks."""
    return dashboard.hero_pick_share(_read_latest_events(spark, data_dir))


def team_result_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player events by team and result."""
    return dashboard.team_result_breakdown(_read_latest_events(spark, data_dir))


def hero_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest win rates among heroes that meet the minimum pick count."""
    return dashboard.hero_win_rates(_read_latest_events(spark, data_dir))


def kda_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the kill-death-assist ratio."""
    return dashboard.kda_distribution(_read_latest_events(spark, data_dir))


def gpm_xpm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's gold and experience per minute."""
    return dashboard.gpm_xpm_profile(_read_latest_events(spark, data_dir))


def match_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of match durations in five-minute buckets."""
    return dashboard.match_duration_histogram(
        get_latest_matches(_history(spark, data_dir))
    )
