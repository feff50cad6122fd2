"""Hero recommendations using item-based collaborative filtering on accounts' hero pools.

A hero's score for an account is its popularity, boosted by the lift from each hero the account
plays. Lift measures how much more often accounts play both heroes than expected by chance. Lifts
are stored as a sparse table, so the number of heroes is not limited.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    log,
    sequence,
    size,
    when,
    zeroifnull,
)

from matchlog.functions.game import has_hero
from matchlog.operators.latest import filter_not_null, top_overall, top_per_key
from matchlog.sources.scratch import materialize, materialize_with_metrics


def _compute_lifts(pools: DataFrame, hero_stats: DataFrame, prior: float) -> DataFrame:
    """Compute the log ``lift`` of each (``played``, ``hero_id``) pair, keeping positive values.

    Expected counts adjust for pool size, since a hero co-occurs with every other hero in a pool.
    """
    plays = pools.select("pool", explode("pool").alias("played"))
    pair_counts = (
        plays.withColumn("hero_id", explode("pool"))
        .groupBy("played", "hero_id")
        .count()
    )
    (total_pairs,) = hero_stats.agg(F.sum("company")).first()
    expected = col("company") * (col("own_company") / (total_pairs or 1))
    return (
        pair_counts.filter("played != hero_id")
        .join(hero_stats, "hero_id")
        .join(
            hero_stats.selectExpr("hero_id AS played", "company AS own_company"),
            "played",
        )
        .select(
            "played",
            "hero_id",
            log((col("count") + prior) / (expected + prior)).alias("lift"),
        )
        .filter("lift > 0")
    )


def hero_recommendations(
    events: DataFrame,
    cutoff: datetime,
    n: int = 5,
    min_games: int = 5,
    prior: float = 20.0,
) -> DataFrame:
    """Recommend ``n`` unplayed heroes to accounts with at least ``min_games`` before ``cutoff``.

    The model is trained only on current events before the cutoff, and lifts are smoothed with
    ``prior`` pseudo-accounts that show no lift. For evaluation, ``hit`` indicates whether the
    account later played the hero.
    """
    before_cutoff = col("timestamp") < cutoff
    accounts = (
        filter_not_null(events, "account_id", "timestamp")
        .filter(has_hero())
        .groupBy("account_id")
        .agg(
            count_if(before_cutoff).alias("history_games"),
            collect_set(when(before_cutoff, col("hero_id"))).alias("pool"),
            collect_set(when(~before_cutoff, col("hero_id"))).alias("later"),
        )
    )
    accounts, metrics = materialize_with_metrics(
        accounts.filter("history_games > 0"),
        "pools",
        widest=zeroifnull(F.max(size("pool"))),
    )
    hero_stats = accounts.withColumn("hero_id", explode("pool")).groupBy("hero_id")
    hero_stats = hero_stats.agg(
        count("*").alias("players"), F.sum(size("pool") - 1).alias("company")
    )
    hero_stats = materialize(hero_stats, "audiences")

    # Heroes with no lift are scored on popularity alone, so only the most popular can make top n.
    eligible = accounts.filter(col("history_games") >= min_games)
    account_columns = ["account_id", "history_games"]
    top_heroes = top_overall(
        hero_stats, [desc("players"), "hero_id"], metrics["widest"] + n
    )
    popular = eligible.withColumn("place", explode(sequence(lit(1), size("pool") + n)))
    popular = popular.join(
        top_heroes.select("place", "hero_id", lit(0.0).alias("lift")), "place"
    )
    lifts = materialize(_compute_lifts(accounts, hero_stats, prior), "lifts")
    lift_candidates = eligible.withColumn("played", explode("pool")).join(
        lifts, "played"
    )
    candidates = (
        lift_candidates.drop("played")
        .unionByName(popular.drop("place"))
        .filter("NOT array_contains(pool, hero_id)")
        .groupBy(
            *account_columns,
            "hero_id",
            expr("array_contains(later, hero_id)").alias("hit")
        )
        .agg(expr("sum(bigint(1e9 * lift)) / 1e9").alias("lift"))
        .join(hero_stats, "hero_id")
    )
    score = log("players") + col("lift")
    recommendations = top_per_key(
        candidates, ["account_id"], [score.desc(), "hero_id"], n
    )
    return recommendations.select(
        "account_id", "place", "history_games", "hero_id", "hit"
    )
