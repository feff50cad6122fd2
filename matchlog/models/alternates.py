"""Detect strong players on new or borrowed accounts.

These accounts are unlabelled, so the model is trained on established accounts to predict long-term
skill from a few recent games. An account is flagged when its predicted skill far exceeds its
baseline: the player average for a new account, or otherwise its own historical skill.
"""

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    log,
    map_from_entries,
    size,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from matchlog.analytics.players import add_peer_z_scores
from matchlog.functions.game import has_hero, is_radiant, is_win
from matchlog.operators.latest import filter_not_null, top_per_key
from matchlog.operators.rosters import with_match_totals
from matchlog.sources.scratch import materialize

SKILL_METRICS = ["gpm", "xpm", "last_hits", "kills"]
NEW = "strong_newcomer"
BORROWED = "borrowed"
ORDINARY = "ordinary"
UNPROVEN = "too_little_history"
# An account first seen more than this long after the start of the history is probably new.
WARMUP_PERIOD = timedelta(days=14)

_Z_SCORE_COLUMNS = [f"z_{metric}" for metric in SKILL_METRICS]
_FEATURES = [*_Z_SCORE_COLUMNS, "win_share", "hero_variety", "teammate_experience"]


def _score_games(events: DataFrame) -> DataFrame:
    """Return the games of known accounts with per-metric z-scores and their mean as ``skill``."""
    columns = [
        "match_id",
        "account_id",
        "timestamp",
        "event_id",
        "hero_id",
        "game_mode",
    ]
    games = events.filter(has_hero()).select(
        *columns,
        *SKILL_METRICS,
        is_radiant().alias("radiant"),
        is_win().cast("int").alias("won"),
    )
    scored = add_peer_z_scores(materialize(games, "games"), SKILL_METRICS).fillna(
        0, _Z_SCORE_COLUMNS
    )
    skill = sum(map(col, _Z_SCORE_COLUMNS)) / len(_Z_SCORE_COLUMNS)
    return filter_not_null(scored, "account_id", "timestamp").withColumn("skill", skill)


def _aggregate_career_stats(games: DataFrame) -> DataFrame:
    """Aggregate game count, total skill, first-seen epoch second and hero picks per account."""
    per_hero = games.groupBy("account_id", "hero_id").agg(
        count("*").alias("picks"),
        F.sum("skill").alias("skill"),
        F.min(unix_seconds("timestamp")).alias("since"),
    )
    return per_hero.groupBy("account_id").agg(
        F.sum("picks").alias("games"),
        F.sum("skill").alias("career_skill"),
        F.min("since").alias("since"),
        map_from_entries(collect_list(struct("hero_id", "picks"))).alias("picks"),
    )


def _aggregate_recent_stats(
    games: DataFrame, career_stats: DataFrame, n_recent: int
) -> DataFrame:
    """Average each account's stats over its latest games, including teammates' log game counts."""
    with_experience = games.join(
        career_stats.select("account_id", log("games").alias("own")), "account_id"
    )
    with_team = with_match_totals(
        with_experience, ["radiant"], side=F.sum("own"), size=count("*")
    )
    with_team = with_team.withColumn(
        "teammates", expr("try_divide(side - own, size - 1)")
    )
    return (
        top_per_key(
            with_team, ["account_id"], [desc("timestamp"), desc("event_id")], n_recent
        )
        .groupBy("account_id")
        .agg(
            *[avg(score).alias(score) for score in _Z_SCORE_COLUMNS],
            avg("won").alias("win_share"),
            zeroifnull(avg("teammates")).alias("teammate_experience"),
            avg("skill").alias("recent_skill"),
            collect_list("hero_id").alias("heroes"),
        )
    )


def _build_profiles(events: DataFrame, n_recent: int) -> DataFrame:
    """Build recent-game features per account; ``earlier_skill`` needs ``n_recent`` prior games."""
    games = _score_games(events)
    career_stats = materialize(_aggregate_career_stats(games), "careers")
    new_heroes_sql = "filter(heroes, hero -> picks[hero] = size(filter(heroes, pick -> pick = hero)))"
    earlier_skill_sql = (
        f"(career_skill - {n_recent} * recent_skill) / (games - {n_recent})"
    )
    (history_start,) = career_stats.agg(zeroifnull(F.min("since"))).first()
    derived_columns = {
        "is_new": col("since") > history_start + WARMUP_PERIOD.total_seconds(),
        "hero_variety": size(array_distinct("heroes")) / n_recent,
        "new_hero_share": size(expr(new_heroes_sql)) / n_recent,
        "earlier_skill": when(col("games") >= 2 * n_recent, expr(earlier_skill_sql)),
    }
    eligible = career_stats.filter(col("games") >= n_recent)
    profiles = _aggregate_recent_stats(games, career_stats, n_recent).join(
        eligible, "account_id"
    )
    return profiles.withColumns(derived_columns).drop("picks", "heroes")


def _with_predicted_skill(profiles: DataFrame) -> tuple[DataFrame, float | None]:
    """Add the skill predicted from recent games, and return the model's training RMSE.

    Both are null if there are no established accounts to train on.
    """
    train = filter_not_null(profiles, "earlier_skill")
    if train.isEmpty():
        return profiles.withColumn("apparent_skill", lit(None).cast("double")), None
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    estimator = LinearRegression(
        labelCol="earlier_skill", predictionCol="apparent_skill", regParam=0.01
    )
    model = Pipeline(stages=[assembler, estimator]).fit(train)
    return model.transform(profiles), model.stages[-1].summary.rootMeanSquaredError


def alternate_account_detection(
    events: DataFrame, n_recent: int = 5, threshold: float = 2.5
) -> DataFrame:
    """Classify every account with at least ``n_recent`` games in the current events.

    Skill is the mean z-score of a game's metrics relative to games with the same hero and mode.
    ``apparent_skill`` is predicted from the recent games' metrics, results, heroes and teammates.
    ``suspicion`` is its excess over the expected skill, divided by the model's RMSE. Above
    ``threshold``, the ``verdict`` is ``strong_newcomer`` for a new account, and ``borrowed`` for
    an existing account that also switched to mostly new heroes.

    An existing account with too few earlier games has no baseline, so its suspicion is null and its
    verdict is ``too_little_history``. This applies to every account if there is no training data.
    """
    profiles = materialize(_build_profiles(events, n_recent), "profiles")
    predictions, rmse = _with_predicted_skill(profiles)
    expected_skill = when(col("is_new"), 0.0).otherwise(col("earlier_skill"))
    suspicion = try_divide(col("apparent_skill") - expected_skill, lit(rmse))
    verdict = (
        when(suspicion.isNull(), UNPROVEN)
        .when(suspicion <= threshold, ORDINARY)
        .when(col("is_new"), NEW)
        .when(col("new_hero_share") > 0.5, BORROWED)
        .otherwise(ORDINARY)
    )
    return predictions.select(
        "account_id",
        "games",
        "is_new",
        "apparent_skill",
        "earlier_skill",
        "new_hero_share",
        "teammate_experience",
        suspicion.alias("suspicion"),
        verdict.alias("verdict"),
    )
