"""Per-match operations that tolerate skew, such as bad data putting most rows under one id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window

from matchlog.operators.latest import current_events
from matchlog.operators.skew import hot_key_threshold, measure_key_sizes, salted_join
from matchlog.sources.scratch import materialize

# Metadata key set on the ``match_id`` column once every match is known to fit in a single task.
_COLOCATED_MARKER = "gathered"


def current_rosters(history: DataFrame) -> DataFrame:
    """Return the rows of ``current_events``, partitioned by match unless there is a hot key.

    Usually one shuffle colocates both a match's rows and the versions of its events. If a scan of
    the match ids finds a hot key, the rows stay partitioned by match and slot instead.
    """
    total_rows, max_key_rows = measure_key_sizes(history, ["match_id"])
    if max_key_rows > hot_key_threshold(history.sparkSession, total_rows):
        return current_events(history)
    colocated = current_events(history.repartition("match_id"))
    return colocated.withMetadata("match_id", {_COLOCATED_MARKER: True})


def is_colocated(df: DataFrame) -> bool:
    """Return whether ``df`` comes from a ``current_rosters`` call that found no hot key."""
    return _COLOCATED_MARKER in df.schema["match_id"].metadata


def with_match_totals(
    df: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add aggregates to each row, grouped by match and any ``by`` columns, which must be non-null.

    Colocated matches use a window. Otherwise, this uses partial aggregation and a salted join.
    """
    keys = ["match_id", *by]
    if is_colocated(df):
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    df = materialize(df, "rosters")
    totals = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return salted_join(df, totals, keys)
