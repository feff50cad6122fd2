"""Hero strength from head-to-head results, using the Bradley-Terry model.

A hero of strength ``s`` beats one of strength ``t`` with probability ``s / (s + t)``. As a prior,
every hero gets one win and one loss against an opponent of strength 1, which fixes the scale and
keeps an unbeaten hero's strength finite.

Log strengths are fitted by Newton's method with conjugate gradients. The hero pairs stay
distributed, and each pass over them collects only a few aggregates per hero to the driver.
"""

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlog.functions.game import has_hero
from matchlog.graph.defeats import defeat_edges, match_outcomes
from matchlog.sources.scratch import materialize

logger = logging.getLogger(__name__)

_TOLERANCE = 1e-7
_MAX_NEWTON_STEPS = 200
# The conjugate gradient solver stops once the squared residual has shrunk by this factor.
_INNER_TOLERANCE = 1e-6


class _Likelihood:
    """Log-likelihood derivatives with respect to the heroes' log strengths.

    ``pairs`` must be materialized and ``heroes`` must be sorted.
    """

    def __init__(self, pairs: DataFrame, heroes: np.ndarray):
        self._pairs = pairs
        self._heroes = heroes
        self.passes = 0

    def slopes(
        self, log_strengths: np.ndarray, direction: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient, ``diag(H)`` and ``H @ direction`` for the negative Hessian ``H``."""
        heroes = self._heroes
        names = ["gradient", "diagonal", "product"]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(names), len(heroes)))
            for batch in batches:
                loser, winner = (
                    heroes.searchsorted(batch[endpoint])
                    for endpoint in ("source", "target")
                )
                loss_prob = 1 / (
                    1 + np.exp(log_strengths[winner] - log_strengths[loser])
                )
                residual = batch["weight"].to_numpy() * loss_prob
                curvature = residual * (1 - loss_prob)
                product_term = curvature * (direction[winner] - direction[loser])
                for total, term, sign in zip(
                    sums, (residual, curvature, product_term), (-1, 1, -1)
                ):
                    np.add.at(total, winner, term)
                    np.add.at(total, loser, sign * term)
            yield pa.record_batch([heroes, *sums], ["hero_id", *names])

        schema = "hero_id INT, " + ", ".join(f"{name} DOUBLE" for name in names)
        totals = (
            self._pairs.mapInArrow(aggregate_partition, schema)
            .groupBy("hero_id")
            .sum(*names)
            .toArrow()
        )
        gradient, diagonal, product = (
            column.to_numpy() for column in totals.sort_by("hero_id").columns[1:]
        )
        self.passes += 1
        prior_win_prob = 1 / (1 + np.exp(-log_strengths))
        prior_curvature = 2 * prior_win_prob * (1 - prior_win_prob)
        return [
            gradient + 1 - 2 * prior_win_prob,
            diagonal + prior_curvature,
            product + prior_curvature * direction,
        ]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = target``, preconditioned by ``diagonal``."""
    solution = np.zeros(len(target))
    residual = target
    direction = target / diagonal
    error = initial_error = residual @ direction
    while error > _INNER_TOLERANCE * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _centre_log_strengths(log_strengths: np.ndarray) -> np.ndarray:
    """Shift the log strengths by the optimal common offset, which depends only on the prior."""
    low = -log_strengths.max(initial=0)
    high = -log_strengths.min(initial=0)
    for _ in range(60):
        shift = (low + high) / 2
        low, high = (
            (low, shift)
            if np.tanh((log_strengths + shift) / 2).sum() > 0
            else (shift, high)
        )
    return log_strengths + shift


def fit_strengths(pairs: DataFrame, heroes: np.ndarray) -> tuple[np.ndarray, int]:
    """Fit the model to materialized ``defeat_edges``.

    Returns the strengths of the sorted ``heroes`` and the number of passes over the data.
    """
    likelihood, log_strengths = _Likelihood(pairs, heroes), np.zeros(len(heroes))
    for _ in range(_MAX_NEWTON_STEPS):
        gradient, diagonal, _ = likelihood.slopes(log_strengths, log_strengths)
        step = _solve_conjugate_gradient(
            lambda direction: likelihood.slopes(log_strengths, direction)[2],
            gradient,
            diagonal,
        )
        step_norm = np.abs(step).max(initial=0)
        log_strengths = _centre_log_strengths(
            log_strengths + step / max(step_norm / 2, 1)
        )
        if step_norm < _TOLERANCE:
            return np.exp(log_strengths), likelihood.passes
    raise ArithmeticError(f"the strengths did not settle in {_MAX_NEWTON_STEPS} steps")


def hero_strength_ratings(events: DataFrame) -> DataFrame:
    """Compute each hero's head-to-head ``wins``, ``losses`` and strength from current events."""
    outcomes = match_outcomes(events.filter(has_hero()), "hero_id")
    pairs = materialize(defeat_edges(outcomes), "hero-pairs")
    hero_results = pairs.selectExpr(
        "stack(2, target, weight, 0L, source, 0L, weight) AS (hero_id, wins, losses)"
    )
    records = hero_results.groupBy("hero_id").agg(
        F.sum("wins").alias("wins"), F.sum("losses").alias("losses")
    )
    records = records.toArrow().sort_by("hero_id")
    strengths, num_passes = fit_strengths(pairs, records["hero_id"].to_numpy())
    logger.info("rated %d heroes in %d passes", len(records), num_passes)
    return events.sparkSession.createDataFrame(
        records.append_column("strength", pa.array(strengths))
    )
