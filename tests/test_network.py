"""Test the shuffle cost of graph message passing."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from matchlog.graph import network
from matchlog.sources.scratch import materialize
from tests.rows import values
from tests.shuffles import count_shuffled_values


def test_message_passing_shuffles_vertex_values_but_not_edges(
    spark, large_joins, monkeypatch
):
    monkeypatch.setattr(network, "_LEAST_EDGES_PER_TASK", 2500)
    pairs = spark.range(10_000).selectExpr("id div 100 AS source", "id % 100 AS target")
    edges = materialize(pairs.withColumn("weight", lit(2)), "edges")
    shares = edges.groupBy(col("source").alias("account_id")).agg(
        F.max("source").alias("share")
    )
    with network.message_passing(edges) as send_messages:
        inflows = (
            send_messages(shares).groupBy("target").agg(expr("sum(share * weight)"))
        )
        shuffled = count_shuffled_values(inflows)
        assert values(inflows) == [(target, 9900) for target in range(100)]
    assert (shuffled["weight"], shuffled["share"], shuffled["target"]) == (0, 100, 100)
