"""Top-k reports over hero and player statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, format_string

from matchlog.functions.rounding import round_half_even
from matchlog.operators.latest import top_overall
from matchlog.operators.stats import HERO_KEY, PLAYER_KEY, KDA_COMPONENTS


def top_heroes(hero_stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most-picked heroes with their win rates, breaking ties by id, then name."""
    order = [desc("total_picks"), *map(asc_nulls_last, HERO_KEY)]
    return top_overall(
        hero_stats.select(*HERO_KEY, "total_picks", "win_rate"), order, k
    )


def top_players(player_stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` players by mean kill-death-assist ratio, with no minimum game count."""
    order = [desc("avg_kda"), *map(asc_nulls_last, PLAYER_KEY)]
    projected = player_stats.select(*PLAYER_KEY, "games_played", "avg_kda", "win_rate")
    return top_overall(projected, order, k)


def hero_leaderboard(run_stats: DataFrame, k: int = 10) -> DataFrame:
    """Return each run's ``k`` most-picked heroes, formatted like ``52.0%`` and ``5.7/2.0/14.3``."""
    kda_means = [round_half_even(f"avg_{metric}", 1) for metric in KDA_COMPONENTS]
    return run_stats.filter(col("place") <= k).select(
        "run_id",
        "place",
        *HERO_KEY,
        col("total_picks").alias("picks"),
        col("total_wins").alias("wins"),
        format_string("%.1f%%", round_half_even("win_rate", 1)).alias("win_pct"),
        format_string("%.1f/%.1f/%.1f", *kda_means).alias("kda_line"),
        "avg_kda",
    )
