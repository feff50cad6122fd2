"""Iterative message passing over cached edges, without reshuffling them on each iteration."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, pmod, xxhash64

from matchlog.operators.skew import hot_key_threshold, measure_key_sizes, partitions_for
from matchlog.session import cached
from matchlog.sources.scratch import materialize

MessagePassingFn = Callable[[DataFrame], DataFrame]

_LEAST_EDGES_PER_TASK = 50_000
_MAX_EDGES_PER_TASK = 16_000_000
_BANDS = 4


def _plan_partition_grid(spark: SparkSession, edges: int) -> tuple[int, int]:
    """Return the number of target bands and the number of source partitions per band.

    Each task emits one partial aggregate per target, so use only as many tasks as are needed to
    occupy the cores and stay within the per-task edge limit.
    """
    max_useful_tasks = partitions_for(spark, edges, _LEAST_EDGES_PER_TASK)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(min(max_useful_tasks, num_cores), ceil(edges / _MAX_EDGES_PER_TASK))
    num_bands = min(num_tasks, _BANDS)
    return num_bands, ceil(num_tasks / num_bands)


@contextmanager
def message_passing(edges: DataFrame) -> Iterator[MessagePassingFn]:
    """Partition materialized edges by ``source``, cache them and yield a message-passing function.

    The function takes one row per ``account_id`` and returns every edge joined to its source's
    row. Hot source keys, such as shared accounts, are salted using the ``lane`` column, and their
    rows are replicated for each salt. Hot keys are few by definition, so their list is broadcast.

    Targets are hashed into bands that all reuse one shuffle of the values. A target's edges thus
    span few tasks, which makes partial aggregation by target effective before the next shuffle.
    """
    spark = edges.sparkSession
    key_sizes = measure_key_sizes(edges, ["source"])
    threshold = hot_key_threshold(spark, key_sizes.total)
    join_keys, hot_keys = ["source"], None
    if key_sizes.largest > threshold:
        salt_counts = edges.groupBy("source").agg(
            F.ceil(count("*") / threshold).alias("lanes")
        )
        hot_keys = broadcast(materialize(salt_counts.filter("lanes > 1"), "hubs"))
        salt = expr("pmod(hash(target), coalesce(lanes, 1))")
        edges = (
            edges.join(hot_keys, "source", "left")
            .withColumn("lane", salt)
            .drop("lanes")
        )
        join_keys.append("lane")

    num_bands, num_partitions = _plan_partition_grid(spark, key_sizes.total)

    def build_band(index: int) -> DataFrame:
        band_edges = edges.filter(pmod(xxhash64("target"), lit(num_bands)) == index)
        return band_edges.repartition(num_partitions, *join_keys).sortWithinPartitions(
            *join_keys
        )

    with ExitStack() as stack:
        cached_bands = [
            stack.enter_context(cached(build_band(index))) for index in range(num_bands)
        ]

        def send_messages(values: DataFrame) -> DataFrame:
            senders = values.withColumnRenamed("account_id", "source")
            if hot_keys is not None:
                all_salts = expr("explode(sequence(0, coalesce(lanes, 1) - 1))")
                senders = senders.join(hot_keys, "source", "left").withColumn(
                    "lane", all_salts
                )
            # Co-partition, or Spark would reshuffle the edges when the values have more partitions.
            senders = senders.repartition(num_partitions, *join_keys)
            messages = [
                band.join(senders, join_keys).drop("lane", "lanes")
                for band in cached_bands
            ]
            return reduce(DataFrame.union, messages)

        yield send_messages
