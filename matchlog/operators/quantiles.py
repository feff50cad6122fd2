"""Exact order statistics from value counts.

Rows are pre-aggregated by value, so a group's task processes only its distinct values. Game
metrics and durations in seconds have low cardinality regardless of the number of games.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute counts and cumulative counts per group and distinct value, including null.

    ``copies`` counts the rows with the value. ``samples`` counts the group's non-null values, and
    ``at_or_below`` counts those less than or equal to the current value.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("copies")))
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "samples": non_null_count.over(full_frame),
                "at_or_below": non_null_count.over(running_frame),
            }
        )
    )


def nearest_rank(value_col: str, percentile: int) -> Column:
    """Aggregate ``cumulative_counts`` to the nearest-rank percentile, without interpolation."""
    return expr(
        f"min(if(at_or_below * 100 >= samples * {percentile}, {value_col}, NULL))"
    )


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot ``metrics`` into ``metric`` and ``value`` columns, dropping null values."""
    return df.unpivot(list(id_cols), list(metrics), "metric", "value").filter(
        "value IS NOT NULL"
    )
