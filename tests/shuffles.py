"""Helpers for counting shuffled records from Spark's physical plan metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def _count_shuffled_in_subtree(node) -> Counter:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _count_shuffled_in_subtree(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _count_shuffled_in_subtree(node.plan())
    counts, children = Counter(), node.children()
    if node_type == "ShuffleExchangeExec":
        records_written = node.metrics().apply("shuffleRecordsWritten").value()
        counts.update(dict.fromkeys(node.schema().fieldNames(), records_written))
    return sum(
        (_count_shuffled_in_subtree(children.apply(i)) for i in range(children.size())),
        counts,
    )


def count_shuffled_values(df: DataFrame) -> Counter:
    """Execute ``df`` and return the number of shuffled values per column."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return _count_shuffled_in_subtree(execution.executedPlan())


@contextmanager
def shuffled_by_writes() -> Iterator[Counter]:
    """Accumulate ``count_shuffled_values`` over every Parquet write in the ``with`` block."""
    original_write = DataFrameWriter.parquet
    counts = Counter()

    def count_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        counts.update(count_shuffled_values(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", count_and_write)
        yield counts
