"""Match-level analytics: scoreboards, trends, side balance and concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    expr,
    grouping,
    lit,
    sort_array,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from matchlog.functions.clock import SECONDS_PER_DAY, utc_date
from matchlog.functions.game import (
    DIRE,
    RADIANT,
    assign_team,
    has_hero,
    is_decided,
    is_win,
)
from matchlog.operators.quantiles import unpivot_metrics
from matchlog.operators.rosters import is_colocated, with_match_totals
from matchlog.operators.skew import KeySizes
from matchlog.operators.stats import summarize_matches
from matchlog.operators.timeline import Timeline
from matchlog.schemas import EVENT_KEY

# Start times outside this range of epoch seconds are placeholders or errors.
VALID_START_TIME_RANGE = (1, 4_000_000_000)
SIDE_TOTAL_METRICS = ("kills", "deaths", "gpm", "hero_damage", "tower_damage")
PERFORMANCE_METRICS = (
    "kills",
    "deaths",
    "assists",
    "gpm",
    "xpm",
    "hero_damage",
    "hero_healing",
    "tower_damage",
    "last_hits",
    "denies",
    "level",
)

_SECONDS_PER_HOUR = 3600
_SHARE_METRICS = ("kills", "hero_damage", "gpm")


def match_team_summary(events: DataFrame) -> DataFrame:
    """Aggregate current events into one row per match and side, with lineup, totals and outcome."""
    picks = sort_array(collect_list(when(has_hero(), struct("player_slot", "hero_id"))))
    sides = events.groupBy("match_id", assign_team().alias("side")).agg(
        count("*").alias("players"),
        array_join(picks["hero_id"].cast("array<string>"), ",").alias("lineup"),
        *[zeroifnull(F.sum(metric)).alias(metric) for metric in SIDE_TOTAL_METRICS],
        F.max(struct("event_id", "radiant_win")).alias("last"),
    )
    window = Window.partitionBy("match_id")
    gpm_lead = when(
        count("*").over(window) == 2, 2 * col("gpm") - F.sum("gpm").over(window)
    )
    won = F.max("last").over(window)["radiant_win"] == (col("side") == RADIANT)
    return sides.withColumns({"gpm_lead": gpm_lead, "won": won}).drop("last")


def player_match_contribution(events: DataFrame) -> DataFrame:
    """Compute each current event's kill, damage and gold shares and its rank within its side."""
    involvement = zeroifnull("kills").cast("long") + zeroifnull("assists")
    sort_key = struct(-involvement, zeroifnull("deaths"), "player_slot")
    players = events.select(
        *EVENT_KEY,
        "account_id",
        *_SHARE_METRICS,
        assign_team().alias("side"),
        involvement.alias("involvement"),
        sort_key.alias("standing"),
    )
    totals = {f"side_{metric}": F.sum(metric) for metric in _SHARE_METRICS}
    key_sizes = KeySizes(0, 0) if is_colocated(events) else None
    ranking = Timeline.of(
        with_match_totals(players, ["side"], **totals),
        ["match_id", "side"],
        ["standing"],
        key_sizes,
    )

    def compute_share(value_col: str, total_metric: str) -> Column:
        return try_divide(zeroifnull(value_col), f"side_{total_metric}")

    return ranking.sum_before(ahead=lit(1)).rows.select(
        *EVENT_KEY,
        "account_id",
        compute_share("involvement", "kills").alias("kill_participation"),
        compute_share("hero_damage", "hero_damage").alias("damage_share"),
        compute_share("gpm", "gpm").alias("gold_share"),
        expr("int(ahead + 1)").alias("side_rank"),
    )


def daily_match_trends(matches: DataFrame) -> DataFrame:
    """Summarize counts, durations, winners and scores of current matches by day and game mode."""
    dated_matches = matches.withColumn("event_date", utc_date("timestamp"))
    return summarize_matches(dated_matches, by=["event_date", "game_mode"])


def side_advantage(matches: DataFrame, z: float = 1.96) -> DataFrame:
    """Test current matches for a significant side advantage, overall and per game mode.

    A side is ``favoured`` if the Wilson score interval of Radiant's win share excludes 0.5.
    """
    win_counts = (
        matches.filter("radiant_win IS NOT NULL")
        .rollup("game_mode")
        .agg(
            when(grouping("game_mode") == 1, "all").otherwise("mode").alias("scope"),
            count("*").alias("matches"),
            count_if("radiant_win").alias("radiant_wins"),
        )
    )
    n, wins = col("matches"), col("radiant_wins")
    centre = (wins + z * z / 2) / (n + z * z)
    margin = z * sqrt(wins / n * (n - wins) + z * z / 4) / (n + z * z)
    lower = when(wins == 0, 0.0).otherwise(centre - margin)
    upper = when(wins == n, 1.0).otherwise(centre + margin)
    return win_counts.select(
        "scope",
        "game_mode",
        "matches",
        "radiant_wins",
        (wins / n).alias("radiant_share"),
        lower.alias("share_low"),
        upper.alias("share_high"),
        when(lower > 0.5, RADIANT)
        .when(upper < 0.5, DIRE)
        .otherwise("neither")
        .alias("favoured"),
    )


def stat_win_correlation(events: DataFrame) -> DataFrame:
    """Compute each metric's Pearson correlation with winning per game mode, from current events.

    The outcome is binary, so this uses the point-biserial formula on the win and loss means.
    """
    decided_events = events.filter(is_decided()).withColumn("won", is_win())
    return (
        unpivot_metrics(decided_events, ["game_mode", "won"], PERFORMANCE_METRICS)
        .groupBy("game_mode", "metric")
        .agg(
            count("*").alias("samples"),
            expr("avg(if(won, value, NULL))").alias("win_mean"),
            expr("avg(if(won, NULL, value))").alias("loss_mean"),
            expr("sqrt(try_divide(var_pop(int(won)), var_pop(value)))").alias("scale"),
        )
        .withColumn("correlation", expr("(win_mean - loss_mean) * scale"))
        .drop("scale")
    )


def concurrent_matches(documents: DataFrame) -> DataFrame:
    """Compute started and active matches, peak concurrency and play time per UTC hour.

    Expects the latest documents. Matches are split at hour boundaries, so each hour gets an
    independent sweep-line pass over at most one net change per second.
    """
    valid_matches = documents.filter(
        col("start_time").between(*VALID_START_TIME_RANGE)
        & col("duration").between(1, SECONDS_PER_DAY)
    )
    hours_sql = f"sequence(start_time - start_time % {_SECONDS_PER_HOUR}, start_time + duration - 1, {_SECONDS_PER_HOUR})"
    intervals = valid_matches.selectExpr(
        "*", f"explode({hours_sql}) AS hour"
    ).selectExpr(
        "hour",
        "int(start_time >= hour) AS starts",
        "greatest(start_time, hour) AS begin",
        f"least(start_time + duration, hour + {_SECONDS_PER_HOUR}) AS end",
    )
    deltas = (
        intervals.selectExpr(
            "hour", "stack(2, begin, 1, starts, end, -1, 0) AS (at, change, starts)"
        )
        .groupBy("hour", "at")
        .agg(
            F.sum("change").alias("change"),
            F.sum("starts").alias("started"),
            expr("count_if(change > 0)").alias("active"),
        )
    )
    concurrency = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    return (
        deltas.withColumn("running", concurrency)
        .groupBy("hour")
        .agg(
            timestamp_seconds("hour").alias("hour_start"),
            F.sum("started").alias("started"),
            F.sum("active").alias("active"),
            F.max("running").alias("peak"),
            expr("sum(change * (hour - at))").alias("match_seconds"),
        )
        .drop("hour")
    )
