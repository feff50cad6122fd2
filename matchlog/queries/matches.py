"""Queries for match-level statistics and event data quality."""

from pyspark.sql import DataFrame, SparkSession

from matchlog.analytics import matches, quality, sketches
from matchlog.operators.latest import get_latest_documents, get_latest_matches
from matchlog.sources.landing import Landing, repartition_small_input


def match_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scoreboard row per match and team."""
    return matches.match_team_summary(Landing(spark, data_dir).current_rosters())


def player_match_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's share of their team's kills, damage and gold."""
    return matches.player_match_contribution(Landing(spark, data_dir).current_rosters())


def daily_match_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize match counts, durations, winners and scores by day and game mode."""
    return matches.daily_match_trends(
        get_latest_matches(Landing(spark, data_dir).player_events())
    )


def side_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether one side of the map wins more often than expected by chance."""
    return matches.side_advantage(
        get_latest_matches(Landing(spark, data_dir).player_events())
    )


def stat_win_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between performance metrics and winning, per game mode."""
    return matches.stat_win_correlation(Landing(spark, data_dir).current_events())


def concurrent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match concurrency by hour."""
    return matches.concurrent_matches(
        get_latest_documents(Landing(spark, data_dir).match_documents())
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of performance metrics by game mode and week."""
    return sketches.stat_quantiles(Landing(spark, data_dir).player_events())


def match_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored match for missing, invalid or inconsistent data."""
    return quality.match_integrity_audit(Landing(spark, data_dir).current_rosters())


def reconcile_log_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the event log and the event table."""
    landing = Landing(spark, data_dir)
    return quality.reconcile_log_and_table(
        repartition_small_input(landing.event_log()), landing.player_events()
    )


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values changed by refetches and corrections."""
    return quality.refetch_changes(Landing(spark, data_dir).player_events())


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, cardinality, skew and range of each event column."""
    return quality.event_column_profile(
        repartition_small_input(Landing(spark, data_dir).player_events())
    )
