"""Hot key detection and joins for skewed data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from matchlog.operators.latest import filter_not_null

# Session config: a key with at most this many rows is never split.
HOT_KEY_SETTING = "spark.matchlog.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000
# The maximum number of logical splits per table, which bounds the number of hot keys.
MAX_SPLITS = 1 << 14

_BLOCK_ROWS = 128


class KeySizes(NamedTuple):
    """The total row count and the row count of the largest key."""

    total: int
    largest: int


def measure_key_sizes(df: DataFrame, keys: Sequence[str]) -> KeySizes:
    """Measure the row counts of non-null keys in one pre-aggregated pass over the key columns."""
    counts = filter_not_null(df, *keys).groupBy(*keys).count()
    total_rows, max_key_rows = counts.agg(F.sum("count"), F.max("count")).first()
    return KeySizes(total_rows or 0, max_key_rows or 0)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, total_rows: int, min_rows: int) -> int:
    """Return the shuffle partition count, reduced if needed to give each ``min_rows`` rows."""
    return max(1, min(shuffle_partitions(spark), total_rows // min_rows))


def balanced_key_limit(spark: SparkSession, total_rows: int) -> int:
    """Return the most rows a key can have without causing skew: a quarter of a task's share."""
    return total_rows // min(4 * shuffle_partitions(spark), MAX_SPLITS)


def hot_key_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count, out of ``total_rows``, above which a key is worth splitting."""
    min_threshold = int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    return max(min_threshold, balanced_key_limit(spark, total_rows), 1)


def salted_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a materialized ``df`` to ``lookup``, salting the join keys to handle skew.

    Lookup rows are replicated only for the salts their key occurs with, so rare keys stay cheap.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(MAX_SPLITS)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"]).drop("_salt")


def block_join(left: DataFrame, right: DataFrame, key: str, size_col: str) -> DataFrame:
    """Join two tables on a skewed many-to-many key, one square block per task.

    Both must have ``size_col``, an upper bound on the key's row count on either side.
    """
    num_blocks = ceil(col(size_col) / _BLOCK_ROWS)
    join_keys = [key, "_row", "_column"]
    num_partitions = shuffle_partitions(left.sparkSession)

    def to_blocks(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.withColumn(salt_col, pmod(xxhash64(*df.columns), num_blocks))
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), num_blocks - 1))
        )
        return replicated.drop(size_col).repartition(num_partitions, *join_keys)

    joined = to_blocks(left, "_row", "_column").join(
        to_blocks(right, "_column", "_row"), join_keys
    )
    return joined.drop("_row", "_column")
