"""Connected components of a graph represented as an edge table."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchlog.sources.scratch import materialize


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader (representative) using a seeded hash order.

    Each node picks its lowest-ranked neighbour, and its leader is the lowest-ranked node in that
    neighbour's closed neighbourhood. The second hop merges all leaves of a hub in one iteration.
    """
    source_rank, target_rank = (
        f"struct(xxhash64({endpoint}, {seed}), {endpoint} AS node)"
        for endpoint in ("source", "target")
    )
    candidates = edges.groupBy("source").agg(
        expr(f"min({target_rank}).node").alias("neighbour"),
        expr(f"min(least({source_rank}, {target_rank})).node").alias("lowest"),
    )
    candidates = materialize(candidates, "choices")
    neighbour_minima = candidates.selectExpr("source AS neighbour", "lowest AS leader")
    leaders = candidates.join(neighbour_minima, "neighbour").selectExpr(
        "source AS node", "leader"
    )
    return materialize(leaders, "leaders", candidates)


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        joined = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges.filter("source != target").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a symmetric edge table with its component's ``leader``.

    Each iteration merges every node into a randomly chosen nearby node, shrinking any graph by a
    constant factor. Even long chains therefore take O(log n) iterations, each on a smaller graph
    (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges = edges.select("source", "target")
    levels = []
    for seed in count():
        levels.append(_select_leaders(edges, seed))
        edges = materialize(_contract_edges(edges, levels[-1]), "edges", edges)
        if edges.isEmpty():
            break
    components = levels.pop()
    for level in reversed(levels):
        roots = components.selectExpr("node AS leader", "leader AS top")
        components = level.join(roots, "leader", "left").selectExpr(
            "node", "coalesce(top, leader) AS leader"
        )
    return components
