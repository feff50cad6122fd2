"""Queries for player accounts: history, teammates and skill ratings."""

from pyspark.sql import DataFrame, SparkSession

from matchlog.analytics import histories, players, sketches
from matchlog.graph import dominance, skill, teammates
from matchlog.sources.landing import Landing
from matchlog.sources.outputs import write_table
from matchlog.sources.scratch import new_scratch_path


def player_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a dimension table of each account's names and their validity periods."""
    name_history = histories.player_name_history(
        Landing(spark, data_dir).player_events()
    )
    return write_table(name_history, new_scratch_path(spark, "stores"), "player_names")


def player_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's longest and current streaks."""
    return histories.player_streaks(Landing(spark, data_dir).player_events())


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's games by actual match time."""
    return histories.player_sessions(Landing(spark, data_dir).match_documents())


def player_prior_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game with the player's statistics from prior games."""
    return histories.player_prior_form(Landing(spark, data_dir).player_events())


def player_hero_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's hero pool diversity and most-played hero."""
    return players.player_hero_pool(Landing(spark, data_dir).current_events())


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-by-week retention for each weekly cohort of new accounts."""
    return players.weekly_retention(Landing(spark, data_dir).current_events())


def frequent_teammates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's most frequent teammates."""
    return players.frequent_teammates(Landing(spark, data_dir).current_rosters())


def outlier_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that consistently earn more than their peers."""
    return players.outlier_accounts(Landing(spark, data_dir).current_events())


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of regular teammates."""
    edges = teammates.teammate_links(Landing(spark, data_dir).current_rosters())
    return teammates.teammate_components(edges)


def teammate_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the teammate graph."""
    edges = teammates.teammate_links(Landing(spark, data_dir).current_rosters())
    return teammates.teammate_communities(edges)


def player_dominance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by the opponents they defeated."""
    return dominance.player_dominance_rank(Landing(spark, data_dir).current_rosters())


def player_skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's skill rating after the final week."""
    return skill.player_skill_ratings(Landing(spark, data_dir).current_rosters())


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day active account counts."""
    return sketches.active_players(Landing(spark, data_dir).player_events())


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with a disproportionate share of all events."""
    return sketches.most_active_accounts(Landing(spark, data_dir).player_events())
