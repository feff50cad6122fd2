"""Weighted PageRank, iterated to convergence with Anderson acceleration.

Power iteration takes over a hundred steps when score accumulates slowly in a small rank sink.
Each pass therefore starts from the combination of recent iterates that minimises their combined
residual (Anderson, 1965), which converges to the same scores much faster.

The state has one row per account, with its latest iterate (``result``), the deltas between
consecutive iterates (``moves``) and each pass's residual (``changes``), both newest first. The two
arrays only guide the extrapolation and shrink as the scores converge, so single precision suffices.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, zeroifnull

from matchlog.functions.costly import with_pushdown_barrier
from matchlog.functions.matrices import invert_symmetric
from matchlog.sources.scratch import materialize, materialize_with_metrics, release

# Power iteration steps per pass. The state is materialized once per pass.
_STEPS_PER_PASS = 2
# The number of iterates used for Anderson mixing.
_HISTORY_SIZE = 6
# Anderson mixing may not converge, so fall back to power iteration after this many passes.
_MAX_ACCELERATED_PASSES = 40

PropagateFn = Callable[[DataFrame], DataFrame]


class _AndersonMixer:
    """Computes the mixing ``weights`` of recent iterates from their residuals' Gram matrix."""

    def __init__(self):
        self.weights = np.eye(_HISTORY_SIZE)[0]
        self._products = np.zeros((0, 0))
        self._passes = 0

    def record(self, inner_products: Sequence[float]) -> None:
        """Update the weights from the latest residual's products with itself and earlier ones."""
        self._passes += 1
        size = (
            min(self._passes, _HISTORY_SIZE)
            if self._passes < _MAX_ACCELERATED_PASSES
            else 1
        )
        self._products = np.pad(self._products, (1, 0))[:size, :size]
        self._products[0] = self._products[:, 0] = inner_products[:size]
        # Residuals shrink by orders of magnitude, so the least-squares problem is scaled first.
        scale = np.diag(self._products) ** -0.5
        cosines = self._products * np.outer(scale, scale) + 1e-12 * np.eye(size)
        weights = scale * (invert_symmetric(cosines) @ scale)
        self.weights = np.pad(weights / weights.sum(), (0, _HISTORY_SIZE - size))


def _compute_contributions(scored: DataFrame, score_col: str) -> DataFrame:
    return scored.selectExpr("account_id", f"{score_col} / outgoing AS per_weight")


def _update_scores(
    state: DataFrame, contributions: DataFrame, propagate: PropagateFn, damping: float
) -> DataFrame:
    """Propagate ``contributions`` for one step and add the resulting ``score`` to the state."""
    inflows = (
        propagate(contributions)
        .groupBy("account_id")
        .agg(F.sum("inflow").alias("inflow"))
    )
    score = 1 - damping + damping * zeroifnull("inflow")
    return state.join(inflows, "account_id", "left").withColumn("score", score)


def _with_extrapolated_start(state: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``start``, the mix of recent iterates, computed as the latest minus weighted deltas."""
    delta_weights = [float(weights[lag:].sum()) for lag in range(1, _HISTORY_SIZE)]
    # Array literals are not inlined in the generated code, so later passes can reuse that code.
    weighted = state.withColumn("undone", with_pushdown_barrier(lit(delta_weights)))
    correction = " + ".join(
        f"moves[{lag}] * undone[{lag}]" for lag in range(_HISTORY_SIZE - 1)
    )
    return weighted.withColumn("start", expr(f"result - ({correction})"))


def _next_state(scored: DataFrame) -> DataFrame:
    return scored.selectExpr(
        "account_id",
        "outgoing",
        f"slice(array_prepend(moves, float(score - result)), 1, {_HISTORY_SIZE - 1}) AS moves",
        f"slice(array_prepend(changes, float(score - start)), 1, {_HISTORY_SIZE}) AS changes",
        "score AS result",
    )


def pagerank(
    accounts: DataFrame,
    propagate: PropagateFn,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute each account's PageRank ``score``, normalised to a mean of 1.

    A dangling node (no outgoing edges) distributes its score uniformly. That scales all scores
    equally, so it is skipped during iteration and handled by the final normalisation.

    Args:
        accounts: A materialized table of every ``account_id`` on an edge, with its total
            ``outgoing`` weight, if any.
        propagate: Takes each account's contribution per unit of edge weight (``per_weight``) and
            returns partial ``inflow`` rows to be summed per account.
        tolerance: Iteration stops once no score's relative change in a pass exceeds this value.
    """
    zeros = lit([0.0] * _HISTORY_SIZE).cast("array<float>")
    state = accounts.withColumns({"result": lit(1.0), "moves": zeros, "changes": zeros})
    inner_products = [
        f"sum(double(changes[0]) * changes[{lag}])" for lag in range(_HISTORY_SIZE)
    ]
    metric_exprs = {
        "unsettled": expr(f"count_if(abs(changes[0]) > {tolerance}D * result)"),
        "products": array(*map(expr, inner_products)),
        "mean": avg("result"),
    }
    mixer = _AndersonMixer()
    while True:
        extrapolated = _with_extrapolated_start(state, mixer.weights)
        contributions = _compute_contributions(extrapolated, "start")
        for _ in range(_STEPS_PER_PASS - 1):
            scored = _update_scores(extrapolated, contributions, propagate, damping)
            contributions = materialize(
                _compute_contributions(scored, "score"), "shares", contributions
            )
        new_state = _next_state(
            _update_scores(extrapolated, contributions, propagate, damping)
        )
        state, metrics = materialize_with_metrics(
            new_state, "scores", state, **metric_exprs
        )
        release(contributions)
        if not metrics["unsettled"]:
            break
        mixer.record(metrics["products"])
    return state.select("account_id", (col("result") / metrics["mean"]).alias("score"))
