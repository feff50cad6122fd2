"""Approximate nearest-neighbour search over hero pools, avoiding an all-pairs comparison.

Accounts are sorted by a MinHash signature (their smallest hero hashes), which tends to place
similar pools together, and are compared only within fixed-size blocks. Repeating this with several
orderings improves recall. Unlike hash buckets, blocks stay bounded in size no matter how many
accounts share the same pool.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    desc,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from matchlog.functions.game import has_hero
from matchlog.functions.matrices import build_membership_matrix
from matchlog.operators.latest import filter_not_null, top_per_key
from matchlog.operators.skew import partitions_for
from matchlog.sources.scratch import materialize_with_metrics

BLOCK_SIZE = 512
SIGNATURE_LENGTH = 8
MIN_ORDERINGS = 6

_NEIGHBOR_SCHEMA = (
    "account_id BIGINT, pool_size INT, similar_id BIGINT, similarity DOUBLE"
)

Batches = Iterator[pd.DataFrame]


def _make_block_search(
    n: int, fallback_pools: pd.DataFrame, block_size: int
) -> Callable[[Batches], Batches]:
    """Build a ``mapInPandas`` function that finds each account's top ``n`` neighbours in its block.

    ``fallback_pools`` are added to every block so that even a small one has enough candidates.
    """

    def find_neighbours(block: pd.DataFrame) -> pd.DataFrame:
        block = pd.concat([block, fallback_pools]).drop_duplicates("account_id")
        account_ids = block.account_id.to_numpy()
        sizes = block.pool.map(len).to_numpy(np.int32)
        hero_ids = np.unique(np.concatenate(block.pool.to_numpy()))
        membership = build_membership_matrix(block.pool, hero_ids).astype(np.float32)
        overlap = membership @ membership.T
        # Overlap divided by the sum of pool sizes gives the same ranking as Jaccard similarity.
        scores = overlap / (sizes[:, None] + sizes).astype(np.float32)
        np.fill_diagonal(scores, -1)
        rows = np.tile(np.arange(len(block)), n)
        neighbours = []
        for _ in range(n):
            neighbours.append(scores.argmax(axis=1))
            scores[rows[: len(block)], neighbours[-1]] = -1
        neighbours = np.concatenate(neighbours)
        intersection = overlap[rows, neighbours].astype(np.float64)
        return pd.DataFrame(
            {
                "account_id": account_ids[rows],
                "pool_size": sizes[rows],
                "similar_id": account_ids[neighbours],
                "similarity": intersection
                / (sizes[rows] + sizes[neighbours] - intersection),
            }
        )

    def search(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                yield find_neighbours(batch.iloc[start : start + block_size])

    return search


def _num_orderings(num_accounts: int, block_size: int) -> int:
    """Return the number of orderings, adding two per doubling of accounts to maintain recall."""
    return max(MIN_ORDERINGS, math.ceil(2 * math.log2(num_accounts / block_size)))


def similar_players(
    events: DataFrame, n: int = 5, min_pool_size: int = 10, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find ``n`` accounts with similar hero pools for each account in the current events.

    Only accounts with at least ``min_pool_size`` heroes are included. ``similarity`` is the pair's
    exact Jaccard index, but the search is approximate and may miss the nearest neighbours.
    """
    spark = events.sparkSession
    pools = (
        filter_not_null(events, "account_id")
        .where(has_hero())
        .groupBy("account_id")
        .agg(collect_set("hero_id").alias("pool"))
        .where(size("pool") >= min_pool_size)
    )
    pools, metrics = materialize_with_metrics(pools, "pools", accounts=count("*"))
    n = min(n, metrics["accounts"] - 1)
    candidates = spark.createDataFrame([], _NEIGHBOR_SCHEMA)
    if n > 0:
        fallback_pools = pools.orderBy("account_id").limit(n + 1).toArrow().to_pandas()
        num_orderings = _num_orderings(metrics["accounts"], block_size)
        num_partitions = partitions_for(
            spark, num_orderings * metrics["accounts"], 4 * block_size
        )
        hashes = sort_array(transform("pool", lambda hero: F.hash(hero, "ordering")))
        sort_keys = ["ordering", "signature", "tie"]
        candidates = (
            pools.withColumn("ordering", explode(sequence(lit(1), lit(num_orderings))))
            .withColumn("signature", F.slice(hashes, 1, SIGNATURE_LENGTH))
            .withColumn("tie", xxhash64("account_id", "ordering"))
            .repartitionByRange(num_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("account_id", "pool")
            .mapInPandas(
                _make_block_search(n, fallback_pools, block_size), _NEIGHBOR_SCHEMA
            )
        )
    nearest = top_per_key(
        candidates.distinct(), ["account_id"], [desc("similarity"), "similar_id"], n
    )
    return nearest.select(
        "account_id", "place", "pool_size", "similar_id", "similarity"
    )
