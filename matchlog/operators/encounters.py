"""Find pairs of accounts that appear together in multiple matches.

A match has ten players and so at most 45 pairs. However, bad data can put any number of accounts
under one match id, and a full self-join would take quadratic time for pairs that nearly all occur
only once. Such oversized matches are only checked for candidate pairs found in other matches,
which misses no recurring pair. When the same accounts recur across oversized matches, their pairs
are needed and are generated by a block join with bounded block size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, desc, row_number, struct

from matchlog.operators.rosters import with_match_totals
from matchlog.operators.skew import block_join
from matchlog.sources.scratch import materialize_with_metrics

LARGE_ROSTER_THRESHOLD = 32


def _select_join_side(members: DataFrame, alias: str) -> DataFrame:
    fields = [
        column for column in members.columns if column not in ("match_id", "roster")
    ]
    return members.select("match_id", "roster", struct(*fields).alias(alias))


def repeated_encounters(
    members: DataFrame, min_matches: int, crowd: int = LARGE_ROSTER_THRESHOLD
) -> DataFrame:
    """Return every encounter of each account pair sharing at least ``min_matches`` matches.

    Args:
        members: One row per ``match_id`` and ``account_id``, with any additional columns.
        crowd: The roster size above which a match is excluded from the full self-join.

    Returns:
        ``match_id`` and the two members as structs ``a`` and ``b``, the lower account id first.
        Encounters of pairs that share fewer matches may also be included.
    """
    with_sizes, metrics = materialize_with_metrics(
        with_match_totals(members, roster=count("*")),
        "members",
        crowded=count_if(col("roster") > crowd),
    )
    normal = with_sizes.filter(col("roster") <= crowd)
    is_ordered = "a.account_id < b.account_id"
    joined = _select_join_side(normal, "a").join(
        _select_join_side(normal, "b"), "match_id"
    )
    normal_pairs = joined.filter(is_ordered).drop("roster")
    if not metrics["crowded"]:
        return normal_pairs

    # Prefix filtering: two accounts that share enough matches, all oversized, still share one
    # after each account's ``min_matches - 1`` largest matches are dropped.
    oversized = with_sizes.filter(col("roster") > crowd)
    largest_first = Window.partitionBy("account_id").orderBy(desc("roster"), "match_id")
    ranked = oversized.withColumn("rank", row_number().over(largest_first))
    pruned = ranked.filter(col("rank") >= min_matches).drop("rank")
    block_pairs = block_join(
        _select_join_side(pruned, "a"),
        _select_join_side(pruned, "b"),
        "match_id",
        "roster",
    )
    known_pairs = normal_pairs.unionByName(block_pairs.filter(is_ordered))
    candidates = known_pairs.selectExpr(
        "a.account_id AS low", "b.account_id AS high"
    ).distinct()
    left = _select_join_side(oversized, "a").withColumn("low", col("a.account_id"))
    right = _select_join_side(oversized, "b").withColumn("high", col("b.account_id"))
    oversized_pairs = candidates.join(left, "low").join(right, ["high", "match_id"])
    return normal_pairs.unionByName(oversized_pairs.select("match_id", "a", "b"))
