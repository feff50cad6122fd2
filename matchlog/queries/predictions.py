"""Queries that train a model and return its predictions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from matchlog.analytics.lineups import lineups
from matchlog.models import (
    alternates,
    drafting,
    matches,
    playstyles,
    recommendations,
    similarity,
)
from matchlog.sources.landing import Landing
from matchlog.sources.scratch import new_scratch_path

# Train/test cutoff for recommendations: train on earlier games and evaluate on later ones.
HISTORY_END = datetime(2025, 4, 14, tzinfo=UTC)


def draft_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each match's winner from the drafted heroes."""
    events = Landing(spark, data_dir).current_rosters()
    return matches.draft_win_model(events, new_scratch_path(spark, "model")).predictions


def match_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each match's duration from its game mode and heroes."""
    events = Landing(spark, data_dir).current_rosters()
    return matches.match_duration_model(
        events, new_scratch_path(spark, "model")
    ).predictions


def infer_unknown_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's winner, inferring it from end-of-match statistics when unknown."""
    return matches.infer_unknown_winners(
        Landing(spark, data_dir).current_rosters()
    ).predictions


def playstyle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular players into five play styles."""
    return playstyles.playstyle_clusters(Landing(spark, data_dir).current_events())


def hero_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unplayed heroes per account and flag those it played after the cutoff."""
    events = Landing(spark, data_dir).current_events()
    return recommendations.hero_recommendations(events, HISTORY_END)


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five accounts with similar hero pools for each experienced account."""
    return similarity.similar_players(Landing(spark, data_dir).current_events())


def draft_pick_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three heroes to pick next for each incomplete lineup."""
    return drafting.draft_pick_advice(
        lineups(Landing(spark, data_dir).current_rosters())
    )


def alternate_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely alternate or borrowed accounts used by high-skill players."""
    return alternates.alternate_account_detection(
        Landing(spark, data_dir).current_rosters()
    )
