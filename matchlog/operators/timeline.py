"""Skew-tolerant running totals and look-back windows over the ordered rows of each key.

A window sends all rows of a key to one task. For a hot key, such as a shared account or a log
partition, the rows are split into consecutive slices at sampled boundaries.
Windows then run per slice, with the required state carried over from preceding slices. The
results are exact for any choice of boundaries. Without a hot key, plain windows are used.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    percentile_approx,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from matchlog.functions.costly import with_pushdown_barrier
from matchlog.operators.latest import filter_not_null, top_per_key
from matchlog.operators.skew import (
    MAX_SPLITS,
    KeySizes,
    hot_key_threshold,
    measure_key_sizes,
    shuffle_partitions,
)
from matchlog.sources.scratch import materialize, materialize_with_metrics

# Slices are this many times smaller than the hot key threshold, so they spread evenly over tasks.
_SLICES_PER_LIMIT = 4
# Using only every Nth sampled row as a boundary keeps slices similar in size.
_SAMPLES_PER_SLICE = 8
# Twice the largest expected sample size. This caps the slice boundaries, which are broadcast.
_MAX_SAMPLES = 2 * MAX_SPLITS * _SLICES_PER_LIMIT * _SAMPLES_PER_SLICE

_MAX_RANGES = 256

_SLICE_COLUMN = "_slice"


def running_totals(df: DataFrame, order: str, **totals: str) -> DataFrame:
    """Add inclusive cumulative sums of integer columns to a materialized DataFrame.

    The unique integer column ``order`` is split into ranges that are summed in parallel, each
    offset by the total of the preceding ranges.
    """
    num_ranges = min(shuffle_partitions(df.sparkSession), _MAX_RANGES)
    quantiles = [(i + 1) / num_ranges for i in range(num_ranges)]
    boundaries = df.agg(percentile_approx(order, quantiles)).first()[0] or [0]
    sliced = df.withColumn(
        _SLICE_COLUMN, size(F.filter(lit(boundaries), lambda bound: bound < col(order)))
    )
    sums = sliced.groupBy(_SLICE_COLUMN).agg(
        *[F.sum(column).alias(name) for name, column in totals.items()]
    )
    sums, window = sums.collect(), Window.partitionBy(_SLICE_COLUMN).orderBy(order)
    for name, column in totals.items():
        offsets = [
            sum(row[name] for row in sums if row[_SLICE_COLUMN] < i)
            for i in range(num_ranges + 1)
        ]
        sliced = sliced.withColumn(
            name, get(lit(offsets), _SLICE_COLUMN) + F.sum(column).over(window)
        )
    return sliced.drop(_SLICE_COLUMN)


def _with_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], threshold: int
) -> DataFrame:
    """Add a slice index for keys that are large enough to split; other keys get a null index."""
    sort_key = struct(*order)
    fraction = min(1.0, _SLICES_PER_LIMIT * _SAMPLES_PER_SLICE / threshold)
    sampled = (
        df.select(*keys, sort_key.alias("at"))
        .sample(fraction, seed=1)
        .limit(_MAX_SAMPLES)
    )
    boundaries_sql = f"filter(sort_array(collect_set(at)), (at, n) -> (n + 1) % {_SAMPLES_PER_SLICE} = 0)"
    boundaries, metrics = materialize_with_metrics(
        sampled.groupBy(*keys)
        .agg(expr(boundaries_sql).alias("_cuts"))
        .filter("size(_cuts) > 0"),
        "cuts",
        most=zeroifnull(F.max(size("_cuts"))),
    )
    sliced = df.join(
        broadcast(boundaries.withColumn("_passed", lit(0))), list(keys), "left"
    )
    # Binary search for the number of boundaries at or before the row, one projection per bit.
    for bit in reversed(range(metrics["most"].bit_length())):
        candidate = col("_passed") + (1 << bit)
        reached_boundary = get("_cuts", candidate - 1) <= sort_key
        sliced = sliced.withColumn(
            "_passed", when(reached_boundary, candidate).otherwise(col("_passed"))
        )
    # Block predicate pushdown: inlined into a filter, the expression would triple with every bit.
    return sliced.withColumn(_SLICE_COLUMN, with_pushdown_barrier("_passed")).drop(
        "_cuts", "_passed"
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Each method returns a new timeline with added columns."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sizes: KeySizes | None = None,
        stored: bool = False,
    ) -> "Timeline":
        """Build a timeline from ``df``. Requires non-null keys and a total order within each key.

        Args:
            sizes: Key sizes measured on a superset of the rows that is cheaper to compute.
            stored: Whether ``df`` is cheap to rescan, so slicing can skip materializing it.
        """
        total_rows, max_key_size = sizes or measure_key_sizes(df, keys)
        threshold = hot_key_threshold(df.sparkSession, total_rows)
        if max_key_size <= threshold:
            return cls(df, keys, order, sliced=False)
        materialized = df if stored else materialize(df, "timeline")
        return cls(
            _with_slices(materialized, keys, order, threshold), keys, order, sliced=True
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self._rows.drop(_SLICE_COLUMN) if self.sliced else self._rows

    def sum_before(self, within: Sequence[str] = (), **values: Column) -> "Timeline":
        """Add the sum of each value over the key's preceding rows, or 0 if there are none.

        ``within`` lists additional non-null columns to partition the window by.
        """
        return self._before(
            F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), within, values
        )

    def max_before(self, **values: Column) -> "Timeline":
        """Add the maximum of each value over the key's preceding rows, null if there are none."""
        return self._before(F.max, greatest, (), values)

    def look_back(
        self, depth: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> "Timeline":
        """Add window expressions that read at most ``depth`` rows before the current one."""
        new_columns = dict(build_columns(self._window()))
        if not self.sliced:
            return replace(self, _rows=self._rows.withColumns(new_columns))
        # Every slice after the first contains at least its boundary row, so the last rows of a
        # slice affect at most ``depth`` later slices. Replicate them into those slices as overlap.
        descending_order = [desc(name) for name in self.order]
        tail_rows = top_per_key(
            filter_not_null(self._rows, _SLICE_COLUMN),
            [*self.keys, _SLICE_COLUMN],
            descending_order,
            depth,
        )
        later_slices = explode(
            sequence(col(_SLICE_COLUMN) + 1, col(_SLICE_COLUMN) + depth)
        )
        overlap_rows = tail_rows.drop("place").withColumn(_SLICE_COLUMN, later_slices)
        padded = self._rows.withColumn("_own", lit(True)).unionByName(
            overlap_rows.withColumn("_own", lit(False))
        )
        return replace(
            self, _rows=padded.withColumns(new_columns).filter("_own").drop("_own")
        )

    def _window(self, within: Sequence[str] = ()) -> WindowSpec:
        slice_columns = [_SLICE_COLUMN] if self.sliced else []
        return Window.partitionBy(*self.keys, *within, *slice_columns).orderBy(
            *self.order
        )

    def _before(
        self,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        within: Sequence[str],
        values: Mapping[str, Column],
    ) -> "Timeline":
        def aggregate_preceding(value: Column | str, window: WindowSpec) -> Column:
            return aggregate(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        df, carry_columns = self._rows, dict.fromkeys(values, lit(None))
        if self.sliced:
            group_keys = [*self.keys, *within]
            agg_exprs = [aggregate(value).alias(name) for name, value in values.items()]
            slice_aggs = (
                filter_not_null(df, _SLICE_COLUMN)
                .groupBy(*group_keys, _SLICE_COLUMN)
                .agg(*agg_exprs)
            )
            cross_slice_window = Window.partitionBy(*group_keys).orderBy(_SLICE_COLUMN)
            carry = struct(
                *[
                    aggregate_preceding(name, cross_slice_window).alias(name)
                    for name in values
                ]
            )
            carry_by_slice = slice_aggs.select(
                *group_keys, _SLICE_COLUMN, carry.alias("_carry")
            )
            df = df.join(carry_by_slice, [*group_keys, _SLICE_COLUMN], "left")
            carry_columns = {name: col("_carry")[name] for name in values}
        window = self._window(within)
        new_columns = {
            name: combine(
                carry_columns[name], aggregate_preceding(values[name], window)
            )
            for name in values
        }
        return replace(self, _rows=df.withColumns(new_columns).drop("_carry"))
