"""Queries for hero statistics and hero combinations."""

from pyspark.sql import DataFrame, SparkSession

from matchlog.analytics import drafts, heroes, lineups, sketches
from matchlog.graph import strength
from matchlog.sources.landing import Landing, repartition_small_input
from matchlog.sources.outputs import write_table
from matchlog.sources.scratch import new_scratch_path


def hero_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's results against each enemy hero."""
    return lineups.hero_matchups(Landing(spark, data_dir).current_rosters())


def hero_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often hero pairs are picked and win together with the expected rates."""
    return lineups.hero_synergy(Landing(spark, data_dir).current_rosters())


def frequent_hero_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of three to five heroes frequently picked on the same team."""
    return lineups.frequent_hero_combos(Landing(spark, data_dir).current_rosters())


def hero_draft_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's draft priority per game mode, based on picks and bans."""
    return drafts.hero_draft_priority(
        drafts.get_latest_drafts(Landing(spark, data_dir).match_drafts())
    )


def hero_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's daily pick share and seven-day win rate."""
    return heroes.hero_daily_trend(Landing(spark, data_dir).current_events())


def hero_weekly_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heroes with the largest week-over-week change in pick share."""
    return heroes.hero_weekly_movers(Landing(spark, data_dir).current_events())


def hero_mode_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of hero, game mode and team."""
    return heroes.hero_mode_cube(Landing(spark, data_dir).current_events())


def hero_win_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's win rate in short, medium and long matches."""
    return heroes.hero_win_by_duration(Landing(spark, data_dir).current_events())


def hero_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of each hero's performance metrics."""
    return heroes.hero_benchmarks(Landing(spark, data_dir).current_events())


def performance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's performance percentiles among all games on the same hero."""
    return heroes.performance_percentiles(Landing(spark, data_dir).current_events())


def top_players_per_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five regular players of each hero."""
    return heroes.top_players_per_hero(Landing(spark, data_dir).current_events())


def hero_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's strength rating, adjusted for opponent strength."""
    return strength.hero_strength_ratings(Landing(spark, data_dir).current_rosters())


def approx_hero_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts per hero, by week and overall, from stored weekly sketches."""
    weekly_sketches = sketches.hero_audience_sketches(
        Landing(spark, data_dir).player_events()
    )
    stored_sketches = write_table(
        weekly_sketches, new_scratch_path(spark, "stores"), "hero_audience"
    )
    return sketches.hero_audience(stored_sketches)


def snapshot_hero_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's weekly statistics from the saved snapshots."""
    return heroes.snapshot_hero_history(
        repartition_small_input(Landing(spark, data_dir).hero_snapshots())
    )
