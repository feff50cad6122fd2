"""NumPy helpers for small hero-by-hero matrices, and for applying them to batches of rows."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Several times the number of heroes in the game. A square matrix of this size takes 8 MB.
MAX_MATRIX_HEROES = 1024

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_membership_matrix(sets: pd.Series, members: np.ndarray) -> np.ndarray:
    """Multi-hot encode each array in ``sets`` as a boolean row. ``members`` must be sorted."""
    flattened = np.concatenate(sets.to_numpy())
    row_indices = np.repeat(np.arange(len(sets)), sets.map(len))
    is_member = np.isin(flattened, members)
    matrix = np.zeros((len(sets), len(members)), dtype=bool)
    matrix[row_indices[is_member], members.searchsorted(flattened[is_member])] = True
    return matrix


def top_n_columns(scores: np.ndarray, excluded: np.ndarray, n: int) -> list[np.ndarray]:
    """Return up to ``n`` non-excluded column indices per row, by descending score, then index."""
    ranking = np.argsort(np.where(excluded, np.inf, -scores), axis=1, kind="stable")[
        :, :n
    ]
    return [
        columns[:num_allowed]
        for columns, num_allowed in zip(ranking, (~excluded).sum(axis=1))
    ]


def invert_symmetric(matrix: np.ndarray) -> np.ndarray:
    """Invert a symmetric, positive definite matrix.

    Uses eigendecomposition because the multithreaded LU factorization in ``inv`` and ``solve``
    deadlocks in some OpenBLAS builds after a fork, and the process forks to launch Spark.
    """
    return np.linalg.pinv(matrix, hermitian=True)
