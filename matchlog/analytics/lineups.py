"""Hero matchups, synergies and frequent combinations. Inputs must be current events.

A lineup is the set of heroes on one side of a match. Combinations are generated per lineup row
and aggregated map-side, so shuffle size is bounded by the number of heroes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from matchlog.functions.game import DIRE, NO_HERO, RADIANT, has_hero, is_radiant, is_win
from matchlog.sources.scratch import materialize, materialize_with_metrics


def collect_side_heroes(side_filter: Column) -> Column:
    """Aggregate a match's events into a sorted array of one side's distinct hero IDs."""
    return sort_array(collect_set(when(side_filter & has_hero(), col("hero_id"))))


def lineups(events: DataFrame) -> DataFrame:
    """Return ``heroes``, ``enemies`` and ``won`` per ``match_id`` and ``side`` with any hero."""
    radiant = is_radiant()
    matches = events.groupBy("match_id").agg(
        collect_side_heroes(radiant).alias("radiant"),
        collect_side_heroes(~radiant).alias("dire"),
        F.max(radiant & is_win()).alias("radiant_won"),
        F.max(~radiant & is_win()).alias("dire_won"),
    )
    stack_args = (
        f"'{RADIANT}', radiant, dire, radiant_won, '{DIRE}', dire, radiant, dire_won"
    )
    sides = matches.selectExpr(
        "match_id", f"stack(2, {stack_args}) AS (side, heroes, enemies, won)"
    )
    return sides.filter("size(heroes) > 0")


def aggregate_hero_pairs(sides: DataFrame, other_ids: Column) -> DataFrame:
    """Count ``games`` and ``wins`` for each lineup hero paired with each ID in ``other_ids``."""
    return (
        sides.withColumn("hero_id", explode("heroes"))
        .withColumn("other_id", explode(other_ids))
        .groupBy("hero_id", "other_id")
        .agg(count("*").alias("games"), count_if("won").alias("wins"))
    )


def hero_matchups(events: DataFrame) -> DataFrame:
    """Compute each hero's win rate against each enemy and the ``lift`` over its baseline rate."""
    # Append a NO_HERO sentinel enemy to every lineup to get each hero's baseline in the same pass.
    pair_stats = aggregate_hero_pairs(lineups(events), array_append("enemies", NO_HERO))
    baseline = F.max(when(col("other_id") == NO_HERO, col("win_rate")))
    return (
        pair_stats.withColumn("win_rate", expr("100 * wins / games"))
        .withColumn(
            "lift", try_divide("win_rate", baseline.over(Window.partitionBy("hero_id")))
        )
        .filter(f"other_id NOT IN ({NO_HERO}, hero_id)")
        .withColumnsRenamed({"other_id": "enemy_id", "games": "meetings"})
    )


def hero_synergy(events: DataFrame) -> DataFrame:
    """Compute pick and win lift for allied hero pairs, relative to their individual baselines."""
    sides, metrics = materialize_with_metrics(
        lineups(events).select("heroes", "won"), "lineups", lineups=count("*")
    )
    # Include self-pairs, which provide each hero's baseline.
    partner_ids = expr("slice(heroes, array_position(heroes, hero_id), size(heroes))")
    pair_stats = aggregate_hero_pairs(sides, partner_ids).withColumn(
        "win_rate", expr("100 * wins / games")
    )
    baseline = F.max(
        when(col("hero_id") == col("other_id"), struct("games", "win_rate"))
    )
    return (
        pair_stats.withColumn("a", baseline.over(Window.partitionBy("hero_id")))
        .withColumn("b", baseline.over(Window.partitionBy("other_id")))
        .filter("hero_id < other_id")
        .selectExpr(
            "hero_id AS hero_a",
            "other_id AS hero_b",
            "games",
            "wins",
            "win_rate",
            f"double(games) * {metrics['lineups']} / (double(a.games) * b.games) AS pick_lift",
            "try_divide(win_rate, (a.win_rate + b.win_rate) / 2) AS win_lift",
        )
    )


def _extend_combos(combos: DataFrame) -> DataFrame:
    """Extend each combination by one hero, emitting a row per subsequent hero in its lineup."""
    return combos.select("*", posexplode("later").alias("at", "hero")).selectExpr(
        "array_append(combo, hero) AS combo",
        "slice(later, at + 2, size(later)) AS later",
        "won",
    )


def frequent_hero_combos(
    events: DataFrame,
    sizes: range = range(3, 6),
    min_games: int = 3,
    support_divisor: int = 5000,
) -> DataFrame:
    """Find hero sets in at least ``min_games`` lineups with support >= ``1 / support_divisor``.

    Uses Apriori pruning: only frequent sets are extended, as no superset of an infrequent set can
    be frequent.
    """
    sides, metrics = materialize_with_metrics(
        lineups(events).select("heroes", "won"), "lineups", lineups=count("*")
    )
    total = metrics["lineups"]
    combos = sides.selectExpr(
        "cast(array() AS ARRAY<INT>) AS combo", "heroes AS later", "won"
    )
    levels = []
    for size in range(1, sizes.stop):
        combos = _extend_combos(combos)
        if size in sizes:
            counts = combos.groupBy("combo").agg(
                count("*").alias("games"), count_if("won").alias("wins")
            )
            frequent = counts.filter(
                f"games >= {min_games} AND games * {support_divisor} >= {total}"
            )
            levels.append(
                frequent if size == sizes[-1] else materialize(frequent, "combos")
            )
            combos = combos.join(levels[-1], "combo", "semi")
    return reduce(DataFrame.unionByName, levels).selectExpr(
        "array_join(cast(combo AS ARRAY<STRING>), ',') AS heroes",
        "size(combo) AS size",
        "games",
        "wins",
        f"games / {total} AS support",
    )
