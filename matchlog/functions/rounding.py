"""Deterministic rounding that does not depend on how rows are partitioned.

Speed-layer metrics round the exact binary value of a double, ties to even, so 1/8 gives 0.12 and
1/40 gives 0.03. Batch-layer metrics round exact quotients of integers, ties away from zero. Spark's
``round`` and ``bround`` do neither: they round a double's shortest decimal representation.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# 2**27 + 1 splits a double into two halves whose products are exact (Dekker, 1971).
_VELTKAMP_SPLITTER = 134217729


def _round_scaled_sql(value: str, scale: int, ties_to_even: bool) -> str:
    """Return SQL that rounds ``value * scale`` to the nearest integer, as a double.

    Floating-point error in the multiplication can produce a false tie. The error term is
    recovered exactly, and its sign shows which side of the midpoint the true product is on.
    """
    value = f"double({value})"
    product = f"({value} * {scale})"
    high = (
        f"({value} * {_VELTKAMP_SPLITTER} - ({value} * {_VELTKAMP_SPLITTER} - {value}))"
    )
    error = f"(({high} * {scale} - {product}) + ({value} - {high}) * {scale})"
    on_tie = (
        f"rint({product})" if ties_to_even else f"{product} + signum({product}) / 2"
    )
    return f"""CASE
        WHEN abs({product} - rint({product})) != 0.5D THEN rint({product})
        WHEN {error} != 0 THEN {product} + signum({error}) / 2
        ELSE {on_tie} END"""


def round_half_even(value: str, places: int = 2) -> Column:
    """Round a double by its exact binary value, ties to even, as Python's ``round`` does."""
    scale = 10**places
    return expr(f"{_round_scaled_sql(value, scale, ties_to_even=True)} / {scale}")


def is_finite(value: str) -> Column:
    """Return whether a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return expr(f"abs(double({value})) < double('inf')")


def to_hundredths(value: str) -> Column:
    """Convert a double to whole hundredths, rounding ties away from zero; null if not finite.

    The result is a double to avoid overflow, and its sums are exact up to 2**53.
    """
    return when(
        is_finite(value), expr(_round_scaled_sql(value, 100, ties_to_even=False))
    )


def rounded_ratio(total: str, count: str, places: int = 2) -> Column:
    """Divide two integers exactly and round the quotient, ties away from zero.

    Returns null if ``count`` is 0. A total that exceeds 64 bits has no precision left to round,
    so it falls back to plain division.
    """
    scale = 10**places
    dividend = f"try_cast({total} AS BIGINT)"
    divisor = f"if(({count}) = 0, NULL, {count})"
    rounding_offset = f"if({dividend} < 0, -{divisor}, {divisor})"
    fraction = f"({dividend} % {divisor} * {2 * scale} + {rounding_offset}) div (2 * {divisor})"
    exact = f"(({dividend} div {divisor}) * {scale} + {fraction}) / {scale}"
    return expr(f"coalesce({exact}, ({total}) / {divisor})")
