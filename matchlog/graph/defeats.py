"""The defeat graph, with an edge from each loser of a match to each winner.

A regular match produces 25 explicit edges. Bad data can put any number of accounts under one
match id, so large matches are stored as membership rows and their edges are left implicit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    sort_array,
    struct,
    when,
)

from matchlog.functions.game import LOSS, WIN, is_win
from matchlog.operators.rosters import with_match_totals
from matchlog.operators.skew import block_join, salted_join
from matchlog.sources.scratch import materialize


def match_outcomes(events: DataFrame, entity_col: str) -> DataFrame:
    """Group current events by match, collecting ``entity_col`` into ``losers`` and ``winners``."""

    def collect_by_result(result: str) -> Column:
        return collect_set(when(col("result") == result, col(entity_col)))

    return events.groupBy("match_id").agg(
        collect_by_result(LOSS).alias("losers"), collect_by_result(WIN).alias("winners")
    )


def defeat_edges(outcomes: DataFrame) -> DataFrame:
    """Build loser (``source``) to winner (``target``) edges with the match count as ``weight``.

    Pairs are exploded from each match's row and partially aggregated before the shuffle.
    """
    return (
        outcomes.withColumn("source", explode("losers"))
        .withColumn("target", explode("winners"))
        .filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def account_records(edges: DataFrame) -> DataFrame:
    """Count each account's distinct opponents (``beaten``, ``beaten_by``) and total ``defeats``."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (account_id, lost)"
    )
    return endpoints.groupBy("account_id").agg(
        count_if(col("lost").isNull()).alias("beaten"),
        count("lost").alias("beaten_by"),
        F.sum("lost").alias("defeats"),
    )


class LargeMatchDefeats:
    """Computes exact defeat aggregates for large matches without enumerating their edges."""

    def __init__(self, games: DataFrame):
        """``games`` holds the ``match_id``, ``account_id`` and ``result`` of the large matches."""
        members = games.select(
            "match_id", "account_id", is_win().alias("won")
        ).distinct()
        # An account can be among both the winners and the losers, but does not defeat itself.
        on_both_sides = (
            count("*").over(Window.partitionBy("match_id", "account_id")) - 1
        )
        with_totals = with_match_totals(
            members.withColumn("both", on_both_sides),
            roster=count("*"),
            winners=count_if("won"),
        )
        opponent_count = expr("if(won, roster - winners, winners) - `both`")
        self._members = materialize(
            with_totals.withColumn("facing", opponent_count).drop("winners"), "crowds"
        )

    def inflows(self, contributions: DataFrame) -> DataFrame:
        """Compute each winner's ``inflow`` when losers contribute ``per_weight`` per defeat."""
        members = self._members.join(contributions.fillna(0), "account_id")
        match_totals = (
            members.filter("NOT won")
            .groupBy("match_id")
            .agg(F.sum("per_weight").alias("pool"))
        )
        winners = members.filter("won").join(match_totals, "match_id")
        return winners.selectExpr("account_id", "pool - both * per_weight AS inflow")

    def account_records(self, edges: DataFrame) -> DataFrame:
        """Compute ``account_records`` across both the explicit edges and the large matches."""
        large_match_defeats = self._members.filter("NOT won AND facing > 0").select(
            "account_id", "facing"
        )
        defeats = edges.selectExpr("source AS account_id", "weight AS defeats").union(
            large_match_defeats
        )
        return (
            self._opponents(edges)
            .unionByName(defeats, allowMissingColumns=True)
            .groupBy("account_id")
            .agg(
                expr("sum(if(won, opponents, 0))").alias("beaten"),
                expr("sum(if(NOT won, opponents, 0))").alias("beaten_by"),
                F.sum("defeats").alias("defeats"),
            )
        )

    def _opponents(self, edges: DataFrame) -> DataFrame:
        """Return partial counts that sum to the distinct opponents per account and result.

        Accounts that won (or lost) the same set of large matches are grouped, so the join pairs
        groups rather than accounts. An explicit edge counts only if no large match covers it.
        """
        match_sets = self._members.groupBy("account_id", "won").agg(
            sort_array(collect_list(struct("match_id", "roster"))).alias("crowds")
        )
        match_sets = materialize(match_sets, "crowd-roles")
        groups = match_sets.groupBy("won", "crowds").agg(count("*").alias("accounts"))
        winners, losers = (
            groups.filter(col("won") == won).select(
                inline("crowds"), struct("*").alias(name)
            )
            for won, name in ((True, "winners"), (False, "losers"))
        )
        group_opponents = (
            block_join(winners, losers, "match_id", "roster")
            .selectExpr("stack(2, winners, losers, losers, winners) AS (own, other)")
            .distinct()
            .groupBy("own.won", "own.crowds")
            .agg(F.sum("other.accounts").alias("opponents"))
        )
        large_match_opponents = salted_join(
            match_sets, group_opponents, ["won", "crowds"]
        ).drop("crowds")

        won_in = match_sets.filter("won").selectExpr(
            "account_id AS target", "crowds AS won_in"
        )
        lost_in = match_sets.filter("NOT won").selectExpr(
            "account_id AS source", "crowds AS lost_in"
        )
        self_loops = won_in.selectExpr("target AS source", "target")
        already_counted = "int(arrays_overlap(won_in, lost_in) IS TRUE)"
        corrections = (
            edges.drop("weight")
            .unionByName(self_loops)
            .join(won_in, "target", "left")
            .join(lost_in, "source", "left")
            .selectExpr(
                "stack(2, target, true, source, false) AS (account_id, won)",
                f"int(source != target) - {already_counted} AS opponents",
            )
        )
        return large_match_opponents.unionByName(corrections)
