"""Per-account game histories: name changes, streaks, sessions and recent form.

Shared accounts can cause heavy data skew, so these reports use ``Timeline``. They take the raw
history, where per-account row counts are cheap to measure, and deduplicate replays themselves.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    max_by,
    timestamp_seconds,
    when,
)

from matchlog.analytics.matches import VALID_START_TIME_RANGE
from matchlog.functions.game import ANONYMOUS, LOSS, WIN, has_hero, is_decided, is_win
from matchlog.operators.latest import (
    get_latest_documents,
    current_events,
    filter_not_null,
)
from matchlog.operators.skew import measure_key_sizes
from matchlog.operators.timeline import Timeline
from matchlog.schemas import EVENT_KEY

_ACCOUNT_KEY = ["account_id"]
_GAME_ORDER = ["timestamp", "event_id"]


def _games(history: DataFrame, condition: Column, *columns: Column | str) -> Timeline:
    games = filter_not_null(current_events(history), "account_id", "timestamp").filter(
        condition
    )
    projected = games.select(*_ACCOUNT_KEY, *_GAME_ORDER, *columns)
    return Timeline.of(
        projected, _ACCOUNT_KEY, _GAME_ORDER, measure_key_sizes(history, _ACCOUNT_KEY)
    )


def player_name_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of player names, each valid until the next name change."""
    name_changed = col("renamed").cast("int")
    games = (
        _games(history, col("player_name") != ANONYMOUS, "player_name")
        .look_back(
            1,
            lambda window: {
                "renamed": ~lag("player_name")
                .over(window)
                .eqNullSafe(col("player_name"))
            },
        )
        .sum_before(earlier_names=name_changed)
        .rows.withColumn("own", (col("earlier_names") + name_changed).cast("int"))
    )
    # A version's first game is also assigned to the previous version, to set its ``valid_to``.
    versions = expr("explode(sequence(greatest(int(earlier_names), 1), own))")
    in_version = col("version") == col("own")
    return (
        games.withColumn("version", versions)
        .groupBy("account_id", "version")
        .agg(
            F.max(when(in_version, col("player_name"))).alias("player_name"),
            F.min("timestamp").alias("valid_from"),
            F.max(when(~in_version, col("timestamp"))).alias("valid_to"),
            count_if(in_version).alias("games"),
        )
    )


def player_streaks(history: DataFrame) -> DataFrame:
    """Compute each account's longest win streak, longest loss streak and current streak.

    Games with an unknown result neither extend nor break a streak.
    """
    won = is_win().cast("int")
    games = (
        _games(history, is_decided(), "result")
        .sum_before(wins=won, losses=1 - won)
        .rows
    )
    # Gaps and islands: all wins in a streak share the same prior loss count, and vice versa.
    streaks = games.groupBy(
        "account_id", "result", when(is_win(), col("losses")).otherwise(col("wins"))
    ).agg(count("*").alias("length"), expr("max(wins + losses)").alias("ends_at"))
    return streaks.groupBy("account_id").agg(
        F.sum("length").alias("games"),
        F.max(col("length") * won).alias("longest_win_streak"),
        F.max(col("length") * (1 - won)).alias("longest_loss_streak"),
        when(max_by(is_win(), "ends_at"), WIN).otherwise(LOSS).alias("current_result"),
        max_by("length", "ends_at").alias("current_streak"),
    )


def player_sessions(documents: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each account's matches by their actual start and end times.

    A match begins a new session if it starts more than ``max_gap_seconds`` after all earlier
    matches have ended.
    """

    def explode_accounts(matches: DataFrame) -> DataFrame:
        is_valid = col("start_time").between(*VALID_START_TIME_RANGE) & (
            col("duration") >= 0
        )
        account = explode(array_distinct("accounts")).alias("account_id")
        exploded = matches.filter(is_valid).select(
            account, "start_time", "match_id", "duration"
        )
        return filter_not_null(exploded, "account_id")

    fetches = documents.withColumn("accounts", col("players.account_id"))
    key_sizes = measure_key_sizes(explode_accounts(fetches), _ACCOUNT_KEY)
    end_time = col("start_time") + col("duration")
    is_new_session = expr(f"if(start_time <= busy_until + {max_gap_seconds}, 0, 1)")
    return (
        Timeline.of(
            explode_accounts(get_latest_documents(fetches)),
            _ACCOUNT_KEY,
            ["start_time", "match_id"],
            key_sizes,
        )
        .max_before(busy_until=end_time)
        .sum_before(earlier_sessions=is_new_session)
        .rows.withColumn(
            "session_no", (col("earlier_sessions") + is_new_session).cast("int")
        )
        .groupBy("account_id", "session_no")
        .agg(
            timestamp_seconds(F.min("start_time")).alias("started_at"),
            timestamp_seconds(F.max(end_time)).alias("ended_at"),
            count("*").alias("matches"),
            F.sum("duration").alias("play_seconds"),
        )
    )


def player_prior_form(history: DataFrame, lookback_games: int = 10) -> DataFrame:
    """Compute point-in-time account features for each game, without target leakage.

    Features are prior game counts (overall and on the hero), wins and average GPM over the previous
    ``lookback_games`` games, and whole seconds since the previous game.
    """

    def build_rolling_features(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-lookback_games, -1)
        return {
            "recent_wins": count_if("won").over(lookback_window),
            "recent_gpm": avg("gpm").over(lookback_window),
            "previous_at": lag("timestamp").over(window),
        }

    games = (
        _games(history, lit(True), *EVENT_KEY, "hero_id", "gpm", is_win().alias("won"))
        .sum_before(prior_games=lit(1))
        .sum_before(within=["hero_id"], prior_hero_games=lit(1))
        .look_back(lookback_games, build_rolling_features)
    )
    return games.rows.select(
        *EVENT_KEY,
        "account_id",
        "prior_games",
        when(has_hero(), col("prior_hero_games")).alias("prior_hero_games"),
        "recent_wins",
        "recent_gpm",
        expr(
            "(unix_micros(timestamp) - unix_micros(previous_at)) div 1000000 AS rest_seconds"
        ),
    )
