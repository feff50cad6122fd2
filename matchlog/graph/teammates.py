"""Connected components and communities in the graph of accounts that regularly play together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, when

from matchlog.functions.game import is_radiant
from matchlog.graph.components import connected_components
from matchlog.graph.network import message_passing
from matchlog.operators.encounters import repeated_encounters
from matchlog.operators.latest import filter_not_null
from matchlog.sources.scratch import materialize


def teammate_links(events: DataFrame, min_matches: int = 3) -> DataFrame:
    """Materialize a symmetric edge table of ``source``, ``target`` and ``weight``.

    Two accounts are linked if the current events show them on the same team in at least
    ``min_matches`` matches, and the weight is the number of such matches.
    """
    members = (
        filter_not_null(events, "account_id")
        .groupBy("match_id", "account_id")
        .agg(bit_or(when(is_radiant(), 1).otherwise(2)).alias("sides"))
    )
    links = (
        repeated_encounters(members, min_matches)
        .filter("a.sides & b.sides != 0")
        .groupBy(col("a.account_id").alias("low"), col("b.account_id").alias("high"))
        .agg(count("*").alias("weight"))
        .filter(col("weight") >= min_matches)
        .selectExpr("stack(2, low, high, high, low) AS (source, target)", "weight")
    )
    return materialize(links, "links")


def teammate_components(links: DataFrame) -> DataFrame:
    """Return each linked account's degree, component id (lowest account id) and component size."""
    degrees = links.groupBy(col("source").alias("node")).agg(count("*").alias("links"))
    members = materialize(
        degrees.join(connected_components(links), "node"), "components"
    )
    components = members.groupBy("leader").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return members.join(components, "leader").selectExpr(
        "node AS account_id", "links", "component_id", "component_size"
    )


def teammate_communities(links: DataFrame, max_iterations: int = 10) -> DataFrame:
    """Detect teammate communities using synchronous label propagation.

    In each iteration every account adopts the label with the most votes, breaking ties by lowest
    label. Neighbours vote with their link weight. Each account also votes for its own label through
    a self-loop with its maximum link weight, which prevents labels from oscillating between a pair.
    """
    self_loops = links.groupBy("source").agg(F.max("weight").alias("weight"))
    self_loops = materialize(self_loops.withColumn("target", col("source")), "loops")
    labels = self_loops.selectExpr("source AS account_id", "source AS community_id")
    with message_passing(links.unionByName(self_loops)) as send_messages:
        for _ in range(max_iterations):
            votes = (
                send_messages(labels.select("account_id", "community_id"))
                .groupBy(col("target").alias("account_id"), "community_id")
                .agg(
                    F.sum("weight").alias("votes"),
                    expr("max(source = target)").alias("own"),
                )
            )
            top_label = expr("min(struct(-votes, community_id, own))").alias("winner")
            new_labels = votes.groupBy("account_id").agg(top_label)
            labels = materialize(
                new_labels.select("account_id", "winner.*"), "labels", labels
            )
            if labels.filter("NOT own").isEmpty():
                break
    sizes = labels.groupBy("community_id").agg(count("*").alias("community_size"))
    return labels.join(sizes, "community_id").select(
        "account_id", "community_id", "community_size"
    )
