"""Models that predict match winner and duration, trained on the current events.

Matches whose id is divisible by 5 are held out for evaluation, and every match is scored.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    max_by,
    when,
)

from matchlog.analytics.lineups import collect_side_heroes
from matchlog.analytics.matches import PERFORMANCE_METRICS
from matchlog.functions.game import is_radiant, spelled
from matchlog.functions.rounding import is_finite
from matchlog.session import run_concurrently
from matchlog.sources.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
# L2 penalties on hero coefficients. They do not scale with the data, so only affect rare heroes.
DRAFT_PENALTY = 20
DURATION_PENALTY = 10
# Repeat the game mode token this many times so that regularisation barely shrinks its effect.
MODE_FEATURE_WEIGHT = 10
# Fallback prediction when there is no training data.
DEFAULT_DURATION = 2400.0

_PROBABILITY_EPSILON = 1e-6


class TrainingResult(NamedTuple):
    """Predictions for all matches, the model (None without training data) and holdout metrics."""

    predictions: DataFrame
    model: PipelineModel | None
    quality: dict[str, float | None]


def _build_match_features(
    events: DataFrame, has_label_sql: str, *features: Column
) -> tuple[DataFrame, int]:
    """Materialize each match's latest header, features and ``split``, and count training rows."""
    header_columns = (
        "radiant_win",
        "duration",
        "game_mode",
        "radiant_score",
        "dire_score",
    )
    split = (
        when(expr(f"({has_label_sql}) IS NOT TRUE"), "unlabelled")
        .when(col("match_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    matches = events.groupBy("match_id").agg(
        *[max_by(name, "event_id").alias(name) for name in header_columns], *features
    )
    materialized, metrics = materialize_with_metrics(
        matches.withColumn("split", split),
        "matches",
        train=expr("count_if(split = 'train')"),
    )
    return materialized, metrics["train"]


def _draft_columns() -> list[Column]:
    return [
        collect_side_heroes(is_radiant()).alias("radiant"),
        collect_side_heroes(~is_radiant()).alias("dire"),
    ]


def _hero_tokens(prefix: str, heroes_sql: str) -> Column:
    return expr(f"transform({heroes_sql}, hero -> concat('{prefix} ', hero))")


def _clipped_probability() -> Column:
    probability = vector_to_array(col("probability"))[1]
    return least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )


def _evaluate_and_save(
    predictions: DataFrame,
    model: PipelineModel | None,
    path: str | None,
    evaluate: Callable[[DataFrame], dict[str, float | None]],
) -> TrainingResult:
    """Evaluate predictions on the holdout set and save the model concurrently."""
    tasks = [lambda: evaluate(predictions.filter("split = 'test'"))]
    if model and path:
        tasks.append(lambda: model.save(path))
    metrics = run_concurrently(predictions.sparkSession, *tasks)[0]
    logger.info("quality on held-out matches: %s", metrics)
    return TrainingResult(predictions, model, metrics)


def draft_tokens(side: str = "radiant", opponent: str = "dire") -> Column:
    """Build the draft model's input tokens: the side name, its heroes and the opposing heroes."""
    side_token = array(lit(side))
    return concat(
        side_token, _hero_tokens("with", side), _hero_tokens("against", opponent)
    ).alias("tokens")


def draft_win_model(events: DataFrame, path: str | None = None) -> TrainingResult:
    """Predict Radiant's win probability from the draft with logistic regression saved to ``path``.

    Each match yields one training example per side, so a hero has the same effect on either side.
    """
    matches, train_size = _build_match_features(
        events, "radiant_win IS NOT NULL", *_draft_columns()
    )
    model = None
    scored = matches.withColumn("p_radiant", lit(0.5))
    if train_size:
        train = matches.filter("split = 'train'")
        label = col("radiant_win").cast("double")
        examples = train.select(draft_tokens(), label.alias("label")).unionByName(
            train.select(draft_tokens("dire", "radiant"), (1 - label).alias("label"))
        )
        vectorizer = CountVectorizer(inputCol="tokens", outputCol="features")
        estimator = LogisticRegression(
            regParam=DRAFT_PENALTY / (2 * train_size),
            standardization=False,
            fitIntercept=False,
        )
        model = Pipeline(stages=[vectorizer, estimator]).fit(examples)
        scored = model.transform(matches.select("*", draft_tokens()))
        scored = scored.withColumn("p_radiant", _clipped_probability())

    def evaluate(test: DataFrame) -> dict[str, float]:
        scores_and_labels = test.selectExpr(
            "p_radiant AS rawPrediction", "double(radiant_win) AS label"
        )
        return {
            "area_under_roc": BinaryClassificationEvaluator().evaluate(
                scores_and_labels
            )
        }

    predictions = scored.select("match_id", "split", "radiant_win", "p_radiant")
    return _evaluate_and_save(predictions, model, path, evaluate)


def duration_tokens() -> Column:
    """Build the duration model's input tokens: the game mode and the heroes of both sides."""
    mode_tokens = array_repeat(
        concat(lit("mode "), spelled("game_mode")), MODE_FEATURE_WEIGHT
    )
    return concat(
        mode_tokens, _hero_tokens("hero", "array_union(radiant, dire)")
    ).alias("tokens")


def match_duration_model(events: DataFrame, path: str | None = None) -> TrainingResult:
    """Predict match duration in seconds from game mode and heroes, saving the model to ``path``.

    Ridge regression on log duration keeps predictions positive and is robust to very long matches.
    """
    matches, train_size = _build_match_features(
        events, "duration > 0", *_draft_columns()
    )
    model = None
    scored = matches.withColumn("predicted_duration", lit(DEFAULT_DURATION))
    if train_size:
        examples = matches.select(
            "*", duration_tokens(), log("duration").alias("label")
        )
        vectorizer = CountVectorizer(inputCol="tokens", outputCol="features")
        estimator = LinearRegression(
            regParam=DURATION_PENALTY / train_size, standardization=False
        )
        model = Pipeline(stages=[vectorizer, estimator]).fit(
            examples.filter("split = 'train'")
        )
        scored = model.transform(examples).withColumn(
            "predicted_duration", exp("prediction")
        )

    def evaluate(test: DataFrame) -> dict[str, float | None]:
        mae_sql = "avg(abs(predicted_duration - duration)) AS mean_absolute_error"
        return test.selectExpr(mae_sql).first().asDict()

    predictions = scored.select(
        "match_id", "split", "game_mode", "duration", "predicted_duration"
    )
    return _evaluate_and_save(predictions, model, path, evaluate)


def _log_scale(metric: str) -> Column:
    return when(is_finite(metric), expr(f"log1p(greatest({metric}, 0))"))


def infer_unknown_winners(events: DataFrame, path: str | None = None) -> TrainingResult:
    """Impute missing match winners from the players' final metrics.

    The features are Radiant's leads over Dire in score and in each per-player metric, on a log
    scale, which limits the impact of missing players and outliers. Null leads are filled with zero.
    """
    leads = {
        f"{metric}_lead": avg(when(is_radiant(), _log_scale(metric)))
        - avg(when(~is_radiant(), _log_scale(metric)))
        for metric in (*PERFORMANCE_METRICS, "kda")
    }
    lead_columns = [lead.alias(name) for name, lead in leads.items()]
    matches, train_size = _build_match_features(
        events, "radiant_win IS NOT NULL", *lead_columns
    )
    features = [*leads, "score_lead"]
    matches = matches.withColumn(
        "score_lead", _log_scale("radiant_score") - _log_scale("dire_score")
    )
    matches = matches.fillna(0, features).withColumn(
        "label", col("radiant_win").cast("double")
    )
    model = None
    scored = matches.withColumn("p_radiant", lit(0.5))
    if train_size:
        assembler = VectorAssembler(inputCols=features, outputCol="features")
        estimator = LogisticRegression(family="binomial", regParam=0.003, tol=1e-4)
        model = Pipeline(stages=[assembler, estimator]).fit(
            matches.filter("split = 'train'")
        )
        scored = model.transform(matches).withColumn(
            "p_radiant", _clipped_probability()
        )

    def evaluate(test: DataFrame) -> dict[str, float | None]:
        accuracy_sql = "avg(int((p_radiant >= 0.5) = radiant_win)) AS accuracy"
        return test.selectExpr(accuracy_sql).first().asDict()

    imputed_win = coalesce("radiant_win", col("p_radiant") >= 0.5).alias("filled_win")
    predictions = scored.select(
        "match_id", "split", "radiant_win", "p_radiant", imputed_win
    )
    return _evaluate_and_save(predictions, model, path, evaluate)
