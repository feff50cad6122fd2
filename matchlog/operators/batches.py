"""Split a table into ordered batches for incremental loading or replay."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    transform,
    unix_micros,
)

from matchlog.schemas import TIMESTAMP

DEFAULT_BATCHES = 3


def split_ordered_batches(
    df: DataFrame, column: str, num_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_batches`` similar-sized batches, ordered by a non-null column.

    Each batch is a range filter pushed down to the scan, and every row is in exactly one batch.
    """
    if num_batches < 2:
        return [df]
    fractions = [i / num_batches for i in range(1, num_batches)]
    quantiles = percentile_approx(column, fractions, accuracy=1000)
    is_timestamp = df.schema[column].dataType == TIMESTAMP
    if is_timestamp:
        quantiles = transform(quantiles, lambda ts: unix_micros(ts))
    bounds = [lit(bound) for bound in sorted(set(df.agg(quantiles).first()[0] or ()))]
    batches, remaining = [], df
    for bound in map(timestamp_micros, bounds) if is_timestamp else bounds:
        batches.append(remaining.filter(col(column) <= bound))
        remaining = df.filter(col(column) > bound)
    return [*batches, remaining]
