"""Player analytics on current events: hero pools, retention, teammates and GPM outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    min_by,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from matchlog.functions.clock import utc_week
from matchlog.functions.game import count_wins, has_hero, is_radiant, is_win
from matchlog.operators.encounters import repeated_encounters
from matchlog.operators.latest import filter_not_null, top_per_key
from matchlog.operators.rosters import with_match_totals
from matchlog.sources.scratch import materialize


def player_hero_pool(events: DataFrame) -> DataFrame:
    """Compute each account's hero pool size and most-played hero.

    ``effective_heroes`` is the inverse Simpson index: the number of equally played heroes that
    would give the same pick concentration.
    """
    per_hero = (
        filter_not_null(events, "account_id")
        .filter(has_hero())
        .groupBy("account_id", "hero_id")
        .agg(count("*").alias("picks"), count_wins().alias("wins"))
    )
    return per_hero.groupBy("account_id").agg(
        F.sum("picks").alias("games"),
        count("*").alias("heroes"),
        expr("min(struct(-picks, -wins, hero_id)).hero_id").alias("main_hero_id"),
        expr("max(picks) / sum(picks)").alias("main_share"),
        expr("pow(sum(picks), 2) / sum(pow(picks, 2))").alias("effective_heroes"),
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping accounts by the week they were first seen.

    ``returned`` counts reactivated accounts, which were inactive in the previous week.
    """
    active_weeks = sort_array(collect_set(utc_week("timestamp"))).alias("weeks")
    weekly_activity = (
        filter_not_null(events, "account_id", "timestamp")
        .groupBy("account_id")
        .agg(active_weeks)
        .selectExpr("weeks", "weeks[0] AS cohort_week", "explode(weeks) AS week")
    )
    is_reactivated = expr("week > cohort_week AND NOT array_contains(weeks, week - 7)")
    cohorts = weekly_activity.groupBy(
        "cohort_week", expr("int(datediff(week, cohort_week) div 7)").alias("week_no")
    ).agg(count("*").alias("active"), count_if(is_reactivated).alias("returned"))
    cohort_size = F.max("active").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_week",
        "week_no",
        "cohort_size",
        "active",
        "returned",
        "active / cohort_size AS retention",
    )


def frequent_teammates(
    events: DataFrame, n: int = 5, min_together: int = 2
) -> DataFrame:
    """Return each account's top ``n`` teammates, with games and wins together and games against.

    An account that occupies several slots in a match is assigned to the team of its lowest slot.
    """
    team_slots = events.select(
        "match_id", "player_slot", "account_id", "result", is_radiant().alias("radiant")
    )
    team_slots = with_match_totals(team_slots, ["radiant"], won=F.max(is_win()))
    participants = (
        filter_not_null(team_slots, "account_id")
        .groupBy("match_id", "account_id")
        .agg(
            F.max("radiant").alias("radiant"), min_by("won", "player_slot").alias("won")
        )
    )
    pairs = (
        repeated_encounters(participants, min_together)
        .groupBy(col("a.account_id").alias("low"), col("b.account_id").alias("high"))
        .agg(
            expr("count_if(a.radiant = b.radiant)").alias("together"),
            expr("count_if(a.radiant = b.radiant AND a.won)").alias("wins_together"),
            expr("count_if(a.radiant != b.radiant)").alias("against"),
        )
        .filter(col("together") >= min_together)
        .selectExpr("*", "stack(2, low, high, high, low) AS (account_id, teammate_id)")
    )
    order_by = [desc("together"), desc("wins_together"), "teammate_id"]
    return top_per_key(pairs, ["account_id"], order_by, n).select(
        "account_id", "place", "teammate_id", "together", "wins_together", "against"
    )


def add_peer_z_scores(
    games: DataFrame, metrics: list[str], min_peers: int = 10
) -> DataFrame:
    """Add a ``z_<metric>`` column per metric: its z-score among games with the same hero and mode.

    The score is null if the group has fewer than ``min_peers`` non-null values or zero variance.
    ``games`` is scanned twice.
    """
    keyed_games = games.withColumn("peers", struct("hero_id", "game_mode"))
    peer_stats = keyed_games.groupBy("peers").agg(
        *[
            when(
                (count(metric) >= min_peers) & (F.min(metric) < F.max(metric)),
                struct(
                    avg(metric).alias("mean"), stddev_pop(metric).alias("deviation")
                ),
            ).alias(f"z_{metric}")
            for metric in metrics
        ]
    )
    z_scores = {
        f"z_{x}": expr(f"({x} - z_{x}.mean) / z_{x}.deviation") for x in metrics
    }
    return keyed_games.join(peer_stats, "peers").withColumns(z_scores).drop("peers")


def outlier_accounts(
    events: DataFrame, min_games: int = 5, min_mean_z: float = 0.75
) -> DataFrame:
    """Find accounts whose GPM is consistently well above average for the same hero and mode."""
    games = events.select("account_id", "hero_id", "game_mode", "gpm", "result")
    games = materialize(filter_not_null(games, "gpm").filter(has_hero()), "games")
    return (
        filter_not_null(add_peer_z_scores(games, ["gpm"]), "account_id", "z_gpm")
        .groupBy("account_id")
        .agg(
            count("*").alias("games"),
            count_wins().alias("wins"),
            avg("z_gpm").alias("mean_z"),
            F.max("z_gpm").alias("max_z"),
        )
        .filter((col("games") >= min_games) & (col("mean_z") > min_mean_z))
    )
