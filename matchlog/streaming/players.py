"""Streaming jobs that track each account's recent form and activity sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_if,
    desc,
    expr,
    lag,
    lit,
    reverse,
    size,
    transform,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from matchlog.functions.clock import epoch_day_sql, period_start
from matchlog.functions.game import LOSS, WIN
from matchlog.operators.latest import latest, filter_not_null, top_per_key
from matchlog.schemas import TIMESTAMP, LONG, PLAYER_EVENTS, struct, subset
from matchlog.sources.tables import (
    BatchId,
    KeyedTable,
    TableLayout,
    id_range_partition_sql,
)
from matchlog.streaming.job import DeduplicationStore, StreamJob

FORM_GAMES = 10
SESSION_GAP = timedelta(minutes=90)

_GAME_ORDER = ["timestamp", "event_id"]
_GAME_SCHEMA = subset(
    PLAYER_EVENTS, *_GAME_ORDER, "match_id", "result", "kills", "player_name"
)
# Merges an account's game arrays, newest first, keeping each match's latest version. A correction
# can only make a game newer, so no state is needed for games evicted from the array.
_MERGE_GAMES_SQL = f"""transform(
    array(sort_array(flatten(collect_list(recent)), false)),
    games -> slice(
        filter(games, (game, n) -> array_position(games.match_id, game.match_id) = n + 1),
        1, {FORM_GAMES}))[0]"""
_RECENT_GAMES_LAYOUT = TableLayout(
    struct(account_id=LONG, recent=ArrayType(_GAME_SCHEMA)),
    keys=["account_id"],
    totals={"recent": _MERGE_GAMES_SQL},
)

_ACTIVITY_EVENT_SCHEMA = subset(PLAYER_EVENTS, "account_id", "timestamp", "match_id")
_ACTIVITY_LAYOUT = TableLayout(
    struct(
        account_id=LONG,
        period=TIMESTAMP,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        sightings=LONG,
    ),
    partition_by=id_range_partition_sql(epoch_day_sql("period"), width=7),
    keys=["account_id", "period"],
    totals={
        "first_seen": "min(first_seen)",
        "last_seen": "max(last_seen)",
        "sightings": "sum(sightings)",
    },
)


class PlayerFormJob(StreamJob):
    """Tracks each account's last ten games and current name, handling corrections and late data."""

    name = "form"
    inputs = (struct(_GAME_SCHEMA, account_id=LONG),)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._games = KeyedTable(spark, f"{root}/recent_games", _RECENT_GAMES_LAYOUT)

    def prepare(self, events: DataFrame) -> DataFrame:
        valid_events = filter_not_null(events, "account_id", "match_id", "timestamp")
        return valid_events.select("account_id", *_GAME_SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        games = latest(batch_df, ["account_id", "match_id"], _GAME_ORDER)
        recent_games = top_per_key(
            games, ["account_id"], list(map(desc, _GAME_ORDER)), FORM_GAMES
        )
        self._games.upsert(
            recent_games.withColumn("recent", array(F.struct(*_GAME_SCHEMA.names))),
            batch,
        )

    def read(self) -> DataFrame:
        """Summarise each account's recent games.

        ``form`` has one letter per game, oldest first: ``W``, ``L`` or ``?``.
        """
        result_codes = transform(
            reverse("recent.result"),
            lambda result: when(result == WIN, "W")
            .when(result == LOSS, "L")
            .otherwise("?"),
        )
        total_kills = F.aggregate(
            "recent.kills",
            lit(0).cast("long"),
            lambda acc, kills: acc + zeroifnull(kills),
        )
        latest_game = col("recent")[0]
        return self._games.read().select(
            "account_id",
            size("recent").alias("games"),
            array_join(result_codes, "").alias("form"),
            total_kills.alias("kills"),
            latest_game["match_id"].alias("last_match_id"),
            latest_game["timestamp"].alias("last_seen"),
            latest_game["player_name"].alias("player_name"),
        )


class ActivitySessionsJob(StreamJob):
    """Groups each account's events into sessions, split at gaps longer than ``SESSION_GAP``.

    Events are pre-aggregated per account and period of that length, since all events in a period
    belong to the same session. This caps each account at 16 rows a day, and a late event can
    merge two sessions simply by filling the period between them.
    """

    name = "sessions"
    inputs = (_ACTIVITY_EVENT_SCHEMA,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._sightings = DeduplicationStore(
            spark, f"{root}/sightings", _ACTIVITY_EVENT_SCHEMA
        )
        self._activity = KeyedTable(spark, f"{root}/activity", _ACTIVITY_LAYOUT)

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_not_null(events, "account_id", "timestamp").select(
            *_ACTIVITY_EVENT_SCHEMA.names
        )

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        summary_cols = {
            "period": period_start("timestamp", int(SESSION_GAP.total_seconds())),
            "first_seen": col("timestamp"),
            "last_seen": col("timestamp"),
            "sightings": lit(1),
        }
        self._activity.upsert(
            self._sightings.admit(batch_df, batch).withColumns(summary_cols), batch
        )

    def read(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        account_window = Window.partitionBy("account_id").orderBy("period")
        gap_micros = unix_micros("first_seen") - unix_micros(
            lag("last_seen").over(account_window)
        )
        return (
            self._activity.read()
            .withColumn("opens", gap_micros > SESSION_GAP // timedelta(microseconds=1))
            .withColumn("session", count_if("opens").over(account_window))
            .groupBy("account_id", "session")
            .agg(
                *[
                    expr(aggregate).alias(name)
                    for name, aggregate in _ACTIVITY_LAYOUT.totals.items()
                ]
            )
            .drop("session")
        )
