"""Cluster accounts into play styles by their average metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, stddev_pop

from matchlog.operators.latest import filter_not_null
from matchlog.sources.scratch import materialize_with_metrics

STYLE_METRICS = (
    "kills",
    "deaths",
    "assists",
    "gpm",
    "xpm",
    "last_hits",
    "hero_healing",
    "tower_damage",
)


def playstyle_clusters(
    events: DataFrame, num_clusters: int = 5, min_games: int = 5, seed: int = 1
) -> DataFrame:
    """Return the k-means ``cluster`` and centroid ``distance`` of each account with enough games.

    Features are the account's mean metrics over the current events where none of them is null.
    Each feature is standardised across accounts so that none dominates.
    """
    account_stats = (
        filter_not_null(events, "account_id", *STYLE_METRICS)
        .groupBy("account_id")
        .agg(count("*").alias("games"), *[avg(x).alias(x) for x in STYLE_METRICS])
        .filter(col("games") >= min_games)
    )
    moment_exprs = {f"mean_{x}": avg(x) for x in STYLE_METRICS}
    moment_exprs |= {f"spread_{x}": stddev_pop(x) for x in STYLE_METRICS}
    account_stats, moments = materialize_with_metrics(
        account_stats, "regulars", **moment_exprs
    )
    features = [x for x in STYLE_METRICS if moments[f"spread_{x}"]]
    if not features:
        return account_stats.selectExpr(
            "account_id", "games", "0 AS cluster", "0D AS distance"
        )

    scaled = account_stats.withColumns(
        {x: (col(x) - moments[f"mean_{x}"]) / moments[f"spread_{x}"] for x in features}
    ).withColumn("features", array_to_vector(array(*features)))
    estimator = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
    )
    clustered = estimator.fit(scaled).transform(scaled)
    centroids = clustered.groupBy("cluster").agg(
        *[avg(x).alias(f"centre_{x}") for x in features]
    )
    squared_distance_sql = " + ".join(f"pow({x} - centre_{x}, 2)" for x in features)
    return clustered.join(broadcast(centroids), "cluster").selectExpr(
        "account_id", "games", "cluster", f"sqrt({squared_distance_sql}) AS distance"
    )
