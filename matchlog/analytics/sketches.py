"""Sketch-based estimates, computed in one scan of the event history without shuffling its rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from matchlog.functions.clock import utc_date, utc_week
from matchlog.functions.game import has_hero
from matchlog.functions.rounding import is_finite
from matchlog.operators.latest import filter_not_null
from matchlog.operators.stats import row_count

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
QUANTILE_METRICS = ("kda", "gpm", "xpm", "hero_damage")

_SKETCH_MERGE_BUCKETS = 256


def _audience_aggregates() -> list[Column]:
    return [
        count("*").alias("events"),
        hll_sketch_agg("account_id", HLL_LOG_REGISTERS).alias("sketch"),
    ]


def hero_audience_sketches(history: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HLL ``sketch`` of accounts per hero and week."""
    picks = filter_not_null(history, "account_id", "timestamp").filter(has_hero())
    return picks.groupBy("hero_id", utc_week("timestamp").alias("week_start")).agg(
        *_audience_aggregates()
    )


def hero_audience(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per hero and week, plus an all-time rollup with a null week."""
    keys = [col("hero_id"), col("week_start")]
    return sketches.groupingSets([keys, keys[:1]], *keys).agg(
        F.sum("events").alias("events"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts"),
    )


def active_players(
    history: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct accounts over trailing windows ending on each day that has events.

    One sketch is built per day, and the daily sketches are merged for each window.
    """
    daily_sketches = (
        filter_not_null(history, "account_id", "timestamp")
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(*_audience_aggregates())
    )
    age = col("age")
    active_counts = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch")))).alias(
            f"active_{days}d"
        )
        for days in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", age).alias("event_date"))
        .agg(F.max(when(age == 0, col("events"))).alias("events"), *active_counts)
        .filter("events IS NOT NULL")
    )


def stat_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate metric percentiles by game mode and week, with rank error at most 1/``accuracy``."""
    fractions = [percent / 100 for percent in percentiles]

    def summarize_metric(metric: str) -> Column:
        value = when(is_finite(metric), col(metric).cast("double"))
        return struct(
            lit(metric).alias("metric"),
            count(value).alias("samples"),
            percentile_approx(value, fractions, accuracy).alias("quantiles"),
        )

    grouped = history.groupBy("game_mode", utc_week("timestamp").alias("week_start"))
    quantiles = [
        f"quantiles[{index}] AS p{percent}" for index, percent in enumerate(percentiles)
    ]
    return (
        grouped.agg(array(*map(summarize_metric, QUANTILE_METRICS)).alias("summaries"))
        .select("game_mode", "week_start", inline("summaries"))
        .filter("samples > 0")
        .selectExpr("* EXCEPT (quantiles)", *quantiles)
    )


def most_active_accounts(history: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Estimate event counts for heavy hitters: accounts with at least 1/``one_in_n`` of all events.

    With a capacity of ``16 * one_in_n``, the frequent-items sketches have a combined error below
    25% of that threshold. Filtering at 75% of the threshold therefore keeps every heavy hitter and
    excludes accounts below 50% of it. Per-task sketches are merged in buckets to avoid a
    single-reducer bottleneck.
    """
    events = filter_not_null(history, "account_id")
    capacity = 16 * one_in_n
    sketches = (
        events.withColumn("merger", spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .groupBy("merger")
        .agg(expr(f"approx_top_k(account_id, {capacity}, {capacity})").alias("top"))
    )
    return (
        sketches.select(inline("top").alias("account_id", "events"))
        .groupBy("account_id")
        .agg(F.sum("events").alias("events"))
        .withColumn("total_events", row_count(events))
        .filter(col("events") * one_in_n >= 0.75 * col("total_events"))
    )
