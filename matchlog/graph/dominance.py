"""Account rankings from PageRank on the defeat graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from matchlog.functions.game import LOSS, WIN
from matchlog.graph.defeats import (
    LargeMatchDefeats,
    account_records,
    defeat_edges,
    match_outcomes,
)
from matchlog.graph.network import message_passing
from matchlog.graph.pagerank import pagerank
from matchlog.operators.encounters import LARGE_ROSTER_THRESHOLD
from matchlog.operators.latest import filter_not_null
from matchlog.operators.rosters import with_match_totals
from matchlog.sources.scratch import materialize, materialize_with_metrics


def player_dominance_rank(
    events: DataFrame, damping: float = 0.85, crowd: int = LARGE_ROSTER_THRESHOLD
) -> DataFrame:
    """Run PageRank on the current events' defeat graph, so wins over strong players count more.

    ``beaten`` and ``beaten_by`` count distinct opponents, and scores average 1. Matches with more
    than ``crowd`` accounts count in full, but are not expanded into pairwise edges.
    """
    games = filter_not_null(events, "account_id").filter(col("result").isin(WIN, LOSS))
    games = with_match_totals(
        games.select("match_id", "account_id", "result"), roster=count("*")
    )
    is_large_match = col("roster") > crowd
    games, metrics = materialize_with_metrics(
        games, "games", crowded=count_if(is_large_match)
    )
    outcomes = match_outcomes(games.filter(~is_large_match), "account_id")
    edges = materialize(defeat_edges(outcomes), "defeats")
    large_matches = (
        LargeMatchDefeats(games.filter(is_large_match)) if metrics["crowded"] else None
    )
    records = (
        large_matches.account_records(edges)
        if large_matches
        else account_records(edges)
    )
    records = materialize(records, "records")

    with message_passing(edges) as send_messages:

        def compute_inflows(contributions: DataFrame) -> DataFrame:
            edge_inflows = send_messages(contributions).selectExpr(
                "target AS account_id", "per_weight * weight AS inflow"
            )
            return (
                edge_inflows.unionByName(large_matches.inflows(contributions))
                if large_matches
                else edge_inflows
            )

        scores = pagerank(
            records.withColumnRenamed("defeats", "outgoing"), compute_inflows, damping
        )
    return records.drop("defeats").join(scores, "account_id")
