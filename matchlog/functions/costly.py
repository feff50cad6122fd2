"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(column: Column | str) -> Column:
    """Wrap ``column`` in a generator to block predicate pushdown.

    When Spark pushes a filter towards the scan, it inlines the definition of every referenced
    column, regardless of cost. Filters on a generator's output are not pushed down. Use the result
    as a top-level column of a projection.
    """
    return explode(array(column))
