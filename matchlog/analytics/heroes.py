"""Per-hero pick and performance metrics. Event inputs must be current (deduplicated) events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    max_by,
    posexplode,
    row_number,
    try_divide,
    unix_date,
    zeroifnull,
)

from matchlog.functions.clock import utc_date, utc_week
from matchlog.functions.game import count_wins, has_hero, is_decided, is_win, kda_sql
from matchlog.operators.latest import latest, filter_not_null, top_per_key
from matchlog.operators.quantiles import (
    unpivot_metrics,
    cumulative_counts,
    nearest_rank,
)
from matchlog.operators.stats import KDA_COMPONENTS
from matchlog.schemas import EVENT_KEY
from matchlog.sources.scratch import materialize
from matchlog.sources.snapshots import explode_snapshots

BENCHMARK_METRICS = ("gpm", "xpm", "kills", "last_hits", "hero_damage", "tower_damage")
PERCENTILE_METRICS = {"gpm": "gpm_pct", "xpm": "xpm_pct", "hero_damage": "damage_pct"}
# Inclusive bounds of each match duration band, in seconds.
DURATION_BANDS = {"short": (1, 1799), "medium": (1800, 2699), "long": (2700, 2**31 - 1)}
# Maps each cube dimension to its bit in the ``rolled_up`` bitmask.
CUBE_DIMENSIONS = {"hero_id": 4, "game_mode": 2, "team": 1}


def _filter_timestamped_picks(events: DataFrame) -> DataFrame:
    return filter_not_null(events, "timestamp").filter(has_hero())


def hero_daily_trend(events: DataFrame) -> DataFrame:
    """Compute each hero's daily pick share and rolling seven-day win rate.

    Every hero gets a row for every day with games, so days without picks show as 0.
    """
    daily = (
        _filter_timestamped_picks(events)
        .groupBy("hero_id", utc_date("timestamp").alias("event_date"))
        .agg(count("*").alias("picks"), count_wins().alias("wins"))
    )
    daily = materialize(daily, "hero-days")
    all_heroes = daily.agg(collect_set("hero_id")).scalar()
    hero_date_grid = (
        daily.groupBy("event_date")
        .agg(F.sum("picks").alias("day_picks"))
        .withColumn("heroes", all_heroes)
        .withColumn("hero_id", explode("heroes"))
        .join(daily, ["hero_id", "event_date"], "left")
        .fillna(0, ["picks", "wins"])
    )
    window_7d = (
        Window.partitionBy("hero_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return hero_date_grid.select(
        "hero_id",
        "event_date",
        "picks",
        expr("picks / day_picks").alias("pick_share"),
        F.sum("picks").over(window_7d).alias("picks_7d"),
        F.sum("wins").over(window_7d).alias("wins_7d"),
    ).withColumn("win_rate_7d", expr("try_divide(100 * wins_7d, picks_7d)"))


def hero_weekly_movers(events: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` rising and falling heroes by week-over-week change in pick share."""
    weekly = (
        _filter_timestamped_picks(events)
        .groupBy("hero_id", utc_week("timestamp").alias("week"))
        .count()
    )
    # Emit each count twice: as this week's picks and as the next week's previous picks.
    week_over_week = (
        weekly.selectExpr(
            "hero_id",
            "stack(2, week, count, 0L, week + 7, 0L, count) AS (week_start, picks, previous_picks)",
        )
        .groupBy("week_start", "hero_id")
        .agg(
            F.sum("picks").alias("picks"),
            F.sum("previous_picks").alias("previous_picks"),
        )
    )
    week_window = Window.partitionBy("week_start")
    totals = {"total": F.sum("picks"), "previous_total": F.sum("previous_picks")}
    # Scale the share difference by both totals so it can be compared without rounding error.
    change = expr(
        "cast(picks AS DECIMAL(18)) * previous_total - cast(previous_picks AS DECIMAL(18)) * total"
    )
    movers = (
        week_over_week.withColumns(
            {name: total.over(week_window) for name, total in totals.items()}
        )
        .withColumn("change", change)
        .filter("change != 0")
        .withColumn("direction", expr("if(change > 0, 'up', 'down')"))
    )
    ranked = top_per_key(
        movers, ["week_start", "direction"], [F.abs("change").desc(), "hero_id"], n
    )
    return ranked.selectExpr(
        "week_start",
        "direction",
        "place",
        "hero_id",
        "picks",
        "previous_picks",
        "picks / total AS share",
        "previous_picks / previous_total AS previous_share",
    )


def _partial_distinct_counts(
    df: DataFrame, id_col: str, output_col: str, *aggs: Column
) -> DataFrame:
    """Compute partial distinct counts of ``id_col`` that sum to exact totals per grouping set.

    Only an ID's first row in a group is counted, which avoids expanding the input for all eight
    grouping sets. Finding those rows takes three sorts of each ID's small window partition, since
    every subset of the dimensions is a prefix of one of their rotations.
    """
    dimensions = list(CUBE_DIMENSIONS)
    full_mask = sum(CUBE_DIMENSIONS.values())
    first_row_flags = {}
    for rotation in range(len(dimensions)):
        sort_cols = dimensions[rotation:] + dimensions[:rotation]
        window = Window.partitionBy(id_col).orderBy(*sort_cols)
        mask, is_group_start = full_mask, row_number().over(window) == 1
        first_row_flags.setdefault(mask, is_group_start)
        for dimension in sort_cols:
            mask -= CUBE_DIMENSIONS[dimension]
            is_group_start |= ~lag(dimension).over(window).eqNullSafe(col(dimension))
            first_row_flags.setdefault(mask, is_group_start)
    partial_counts = array(
        *[count_if(f"first_{mask}") for mask in range(full_mask + 1)]
    )
    return (
        df.withColumns(
            {f"first_{mask}": flag for mask, flag in first_row_flags.items()}
        )
        .groupBy(*dimensions)
        .agg(partial_counts.alias("firsts"), *aggs)
        .select("*", posexplode("firsts").alias("rolled_up", output_col))
    )


def hero_mode_cube(events: DataFrame) -> DataFrame:
    """Build a cube of picks, wins, distinct matches and accounts over hero, game mode and team.

    ``rolled_up`` sets a bit for each rolled-up dimension, to distinguish totals from real nulls.
    """
    facts = events.select(
        "match_id", "account_id", *CUBE_DIMENSIONS, "gpm", is_win().alias("won")
    )
    facts = materialize(facts, "cube")
    match_counts = _partial_distinct_counts(
        facts,
        "match_id",
        "matches",
        count("*").alias("picks"),
        count_if("won").alias("wins"),
        F.sum("gpm").alias("gpm"),
        count("gpm").alias("gpm_rows"),
    )
    accounts = (
        filter_not_null(facts, "account_id")
        .select("account_id", *CUBE_DIMENSIONS)
        .distinct()
    )
    account_counts = _partial_distinct_counts(accounts, "account_id", "accounts")
    totals = [
        zeroifnull(F.sum(c)).alias(c) for c in ("picks", "wins", "matches", "accounts")
    ]
    masked_dimensions = {
        name: expr(f"if(rolled_up & {bit} = 0, {name}, NULL)")
        for name, bit in CUBE_DIMENSIONS.items()
    }
    return (
        match_counts.unionByName(account_counts, allowMissingColumns=True)
        .withColumns(masked_dimensions)
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*totals, try_divide(F.sum("gpm"), F.sum("gpm_rows")).alias("avg_gpm"))
    )


def hero_win_by_duration(events: DataFrame) -> DataFrame:
    """Compute each hero's picks and win percentage by duration band, for decided matches."""
    bands = {
        name: col("duration").between(*bounds)
        for name, bounds in DURATION_BANDS.items()
    }
    pick_counts = [
        count_if(band).alias(f"{name}_picks") for name, band in bands.items()
    ]
    win_rates = [
        try_divide(100 * count_if(band & is_win()), count_if(band)).alias(
            f"{name}_win_rate"
        )
        for name, band in bands.items()
    ]
    decided_events = events.filter(has_hero() & is_decided() & (col("duration") > 0))
    return decided_events.groupBy("hero_id").agg(*pick_counts, *win_rates)


def hero_benchmarks(
    events: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the benchmark metrics for each hero."""
    keys = ["hero_id", "metric"]
    metric_values = unpivot_metrics(
        events.filter(has_hero()), ["hero_id"], BENCHMARK_METRICS
    )
    percentile_cols = [nearest_rank("value", p).alias(f"p{p}") for p in percentiles]
    counts = cumulative_counts(metric_values, keys, "value")
    return counts.groupBy(*keys).agg(F.sum("copies").alias("samples"), *percentile_cols)


def performance_percentiles(events: DataFrame) -> DataFrame:
    """Compute each game's percentile ranks: the fraction of same-hero games at or below its value.

    Ranks are computed per distinct value and joined back, to avoid sorting each hero's games.
    """
    games = events.filter(has_hero()).select(*EVENT_KEY, "hero_id", *PERCENTILE_METRICS)
    games = materialize(games, "games")
    counts = cumulative_counts(
        unpivot_metrics(games, ["hero_id"], PERCENTILE_METRICS),
        ["hero_id", "metric"],
        "value",
    )
    ranks = materialize(
        counts.withColumn("grade", expr("at_or_below / samples")), "grades"
    )
    for metric, output_col in PERCENTILE_METRICS.items():
        rank_lookup = ranks.filter(col("metric") == metric).selectExpr(
            "hero_id", f"value AS {metric}", f"grade AS {output_col}"
        )
        games = games.join(rank_lookup, ["hero_id", metric], "left")
    return games.select(*EVENT_KEY, "hero_id", *PERCENTILE_METRICS.values())


def top_players_per_hero(
    events: DataFrame, n: int = 5, min_games: int = 3
) -> DataFrame:
    """Return the top ``n`` accounts per hero by overall KDA ratio, with their latest names."""
    totals = [f"coalesce(sum({metric}), 0)" for metric in KDA_COMPONENTS]
    eligible_players = (
        filter_not_null(events, "account_id")
        .filter(has_hero())
        .groupBy("hero_id", "account_id")
        .agg(
            max_by("player_name", "event_id").alias("player_name"),
            count("*").alias("games"),
            count_wins().alias("wins"),
            expr(kda_sql(*totals)).alias("kda_ratio"),
        )
        .filter(col("games") >= min_games)
    )
    sort_cols = [desc("kda_ratio"), desc("games"), "account_id"]
    return top_per_key(eligible_players, ["hero_id"], sort_cols, n).select(
        "hero_id", "place", "account_id", "player_name", "games", "wins", "kda_ratio"
    )


def snapshot_hero_history(snapshots: DataFrame) -> DataFrame:
    """Aggregate weekly hero picks and wins from snapshots, for weeks with no retained events.

    Each snapshot covers one run, so snapshots are additive. If a hero is duplicated within a
    snapshot, its last entry is used.
    """
    entries = (
        explode_snapshots(snapshots).filter("verdict = 'accepted'").filter(has_hero())
    )
    return (
        latest(entries, ["snapshot_id", "hero_id"], ["position"])
        .groupBy("hero_id", utc_week("saved_at").alias("week_start"))
        .agg(
            count("*").alias("snapshots"),
            F.sum("total_picks").alias("picks"),
            F.sum("total_wins").alias("wins"),
        )
        .withColumn("win_rate", try_divide(100 * col("wins"), "picks"))
    )
