"""Sampling routines for a blocked Gibbs sampler over Pitman-Yor Chinese restaurant processes.

Predictions depend on a seating arrangement only through each dish's table count. Given the rest of
the model, ``c`` customers of a dish sit at ``t`` tables with probability proportional to
``S(c, t) * rate ** t``, where the generalised Stirling number ``S`` sums over all such arrangements
(Teh, 2006; Buntine and Hutter, 2012). Each dish is therefore resampled in a single draw, regardless
of its customer count.

Each sample is determined by its own 64-bit RNG key, so task retries give the same results.
"""

from itertools import pairwise

import numpy as np

from matchlog.llm.arrays import GOLDEN_GAMMA, mix64, run_offsets

MAX_EXACT_CUSTOMERS = 512
_WEIGHT_BATCH_SIZE = 1 << 18


def stream(keys: np.ndarray, *stream_ids: int) -> np.ndarray:
    """Derive RNG keys that are independent of the input keys and of other streams."""
    for stream_id in stream_ids:
        keys = mix64(keys + (stream_id + 1) * GOLDEN_GAMMA % (1 << 64))
    return keys


def _draw_uniform(keys: np.ndarray) -> np.ndarray:
    return ((keys >> 12) + 0.5) / (1 << 52)


def draw_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample unit-scale gamma variates using Marsaglia-Tsang rejection at ``shapes + 1``."""
    samples, pending, attempt_keys = np.empty(len(keys)), np.arange(len(keys)), keys
    while len(pending):
        u_radius, u_angle, u_accept = (
            _draw_uniform(stream(attempt_keys, i)) for i in range(3)
        )
        normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
        d = shapes[pending] + 2 / 3
        v = np.maximum(1 + normal / np.sqrt(9 * d), 1e-100) ** 3
        samples[pending] = d * v
        rejected = np.log(u_accept) >= normal**2 / 2 + d * (1 - v + np.log(v))
        pending, attempt_keys = pending[rejected], stream(attempt_keys[rejected], 3)
    return np.maximum(samples * _draw_uniform(stream(keys, 4)) ** (1 / shapes), 1e-30)


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Build a lookup table of ``log S(c, t)`` for up to ``max_customers`` customers."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for customers in range(max_customers):
        log_s[customers + 1, 1:] = log_s[customers, :-1]
        tables = np.arange(1, customers + 1)
        log_join_weight = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers + 1, tables], log_join_weight
        )
    return log_s


def _draw_tables_approx(
    customers: np.ndarray, rates: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample table counts from a binomial with the saddle-point mean and variance of ``S``."""
    low = np.full(len(rates), -700.0)
    high = np.full(len(rates), 30.0)
    for _ in range(50):
        mid = (low + high) / 2
        gap = 1 / (1 + np.exp(-mid))
        too_many = np.log(rates) + np.log1p(-gap) + (discount - 1) * np.log(
            gap
        ) > np.log(customers)
        low = np.where(too_many, mid, low)
        high = np.where(too_many, high, mid)
    mean = np.minimum(rates / discount * (1 - gap**discount), customers - 1)
    mean_minus_variance = customers * gap / (gap + (1 - discount) * (1 - gap))
    trials = np.ceil(
        np.clip(mean**2 / np.maximum(mean_minus_variance, 1e-100), mean, 1e15)
    )
    extra_tables = [
        np.random.default_rng(key).binomial(n, p)
        for key, n, p in zip(keys.tolist(), trials.astype(np.int64), mean / trials)
    ]
    return np.minimum(1 + np.array(extra_tables, np.int64), customers)


def draw_tables(
    customers: np.ndarray, rates: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample each dish's table count, exactly up to 512 customers and asymptotically above that."""
    tables = np.minimum(customers, 1)
    approx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    tables[approx] = _draw_tables_approx(
        customers[approx], rates[approx], discount, keys[approx]
    )

    exact = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact = exact[np.argsort(customers[exact].astype(np.uint16), kind="stable")]
    sizes = customers[exact]
    log_s = log_stirling(sizes.max(initial=0), discount)
    for start, end in pairwise(
        run_offsets(sizes, np.cumsum(sizes) // _WEIGHT_BATCH_SIZE)
    ):
        batch = exact[start:end]
        counts = np.arange(1, sizes[start] + 1)[:, None]
        log_weights = log_s[sizes[start], counts] + counts * np.log(rates[batch])
        cum_weights = np.cumsum(np.exp(log_weights - log_weights.max(axis=0)), axis=0)
        tables[batch] += (
            cum_weights < _draw_uniform(keys[batch]) * cum_weights[-1]
        ).sum(axis=0)
    return tables
