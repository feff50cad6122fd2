"""Streaming jobs that maintain hero statistics and dashboard counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    percentile_approx,
    timestamp_seconds,
    unix_seconds,
    when,
)

from matchlog.functions.clock import epoch_day_sql, period_start
from matchlog.operators.dashboard import TOP_N_HEROES, explode_panel_buckets
from matchlog.operators.latest import filter_not_null, top_per_key
from matchlog.operators.stats import HERO_METRICS, HERO_KEY, hero_stats
from matchlog.schemas import (
    DOUBLE,
    EVENT,
    EVENT_LOG,
    TIMESTAMP,
    LONG,
    STRING,
    struct,
    subset,
)
from matchlog.sources.event_log import decode_events
from matchlog.sources.tables import (
    BatchId,
    KeyedTable,
    TableLayout,
    Table,
    id_range_partition_sql,
)
from matchlog.streaming.job import DeduplicationStore, StreamJob

WINDOW_SECONDS = 15 * 60

# Every state partition is committed in every micro-batch, so use few partitions and an in-memory
# state store when the state is only a few hundred rows.
_SMALL_STATE_CONF = {
    "spark.sql.shuffle.partitions": 4,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    ),
}
_HERO_STATS_LAYOUT = TableLayout(
    struct(
        subset(EVENT, *HERO_KEY),
        total_picks=LONG,
        total_wins=LONG,
        **{f"avg_{metric}": DOUBLE for metric in HERO_METRICS},
        win_rate=DOUBLE,
    ),
    keys=HERO_KEY,
    order=["total_picks"],
)

# Deduplication key: rows that match on these columns are redeliveries of the same event.
_DASHBOARD_EVENT_SCHEMA = subset(
    EVENT, "timestamp", "match_id", "player_slot", "hero_name", "team", "result"
)
_BUCKET_SCHEMA = struct(
    window_start=TIMESTAMP, panel=STRING, parent=STRING, term=STRING
)
_COUNTS_SCHEMA = struct(_BUCKET_SCHEMA, events=LONG)
_WEEKLY_PARTITION_SQL = id_range_partition_sql(epoch_day_sql("window_start"), width=7)


class HeroStatsJob(StreamJob):
    """Aggregates cumulative hero statistics from the log, with one state store row per hero."""

    name = "hero-stats"
    inputs = (EVENT_LOG,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.settings |= _SMALL_STATE_CONF
        self._stats = KeyedTable(
            spark, f"{root}/cumulative_hero_stats", _HERO_STATS_LAYOUT
        )

    def prepare(self, log: DataFrame) -> DataFrame:
        events = decode_events(log, [*HERO_KEY, "result", *HERO_METRICS])
        return hero_stats(events).drop("timestamp")

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        self._stats.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._stats.read()


def _select_displayed_buckets(counts: DataFrame) -> DataFrame:
    """Select the buckets displayed for each window: the top heroes and all team results."""
    is_hero = col("panel") == "hero"
    with_rank_group = counts.withColumn("apart", when(~is_hero, col("term")))
    rank_keys = ["window_start", "panel", "parent", "apart"]
    ranked = top_per_key(
        with_rank_group, rank_keys, [desc("events"), "term"], TOP_N_HEROES
    )
    return ranked.select(*_COUNTS_SCHEMA.names)


def _to_bucket_counts(events: DataFrame) -> DataFrame:
    count_cols = {
        "window_start": period_start("timestamp", WINDOW_SECONDS),
        "events": lit(1),
    }
    return (
        explode_panel_buckets(events, "hero", "team_result")
        .withColumns(count_cols)
        .select(*_COUNTS_SCHEMA.names)
    )


class DashboardWindowsJob(StreamJob):
    """Counts hero picks and team results per 15-minute window.

    Each event is counted exactly once, no matter how late it arrives.
    """

    name = "windows"
    inputs = (_DASHBOARD_EVENT_SCHEMA,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._sent = DeduplicationStore(
            spark, f"{root}/{self.name}/events", _DASHBOARD_EVENT_SCHEMA
        )
        layout = TableLayout(
            _COUNTS_SCHEMA,
            _WEEKLY_PARTITION_SQL,
            keys=_BUCKET_SCHEMA.names,
            totals={"events": "sum(events)"},
        )
        self._counts = KeyedTable(spark, f"{root}/{self.name}/counts", layout)

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_not_null(events, "timestamp").select(
            *_DASHBOARD_EVENT_SCHEMA.names
        )

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        self._counts.upsert(_to_bucket_counts(self._sent.admit(batch_df, batch)), batch)

    def read(self) -> DataFrame:
        return _select_displayed_buckets(self._counts.read())


class LiveDashboardJob(DashboardWindowsJob):
    """Low-latency variant of ``DashboardWindowsJob`` that defers updates to old windows.

    Events more than ``lateness`` from their batch's median timestamp, which is robust to a bad
    clock, are buffered in a side table. Reads include buffered events, and the buffer is merged
    every ``catch_up`` batches, so neither setting affects the counts.
    """

    name = "live-dashboard"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lateness: str = "1 hour",
        catch_up: int = 30,
    ):
        super().__init__(spark, root)
        self._lateness = lit(lateness).cast("interval")
        self._catch_up = catch_up
        self._waiting = Table(
            spark, f"{root}/{self.name}/waiting", TableLayout(_DASHBOARD_EVENT_SCHEMA)
        )

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        if (batch.number + 1) % self._catch_up == 0:
            buffered = self._waiting.read()
            super().apply(batch_df.unionByName(buffered), batch)
            if buffered_parts := self._waiting.partition_counts(buffered):
                self._waiting.overwrite(buffered.limit(0), buffered_parts)
            return
        # Commit the median with the side table so that a retried batch is split the same way.
        if not self._waiting.has_applied(batch):
            (median,) = batch_df.agg(
                percentile_approx(unix_seconds("timestamp"), 0.5)
            ).first()
            self._waiting.append(
                batch_df.filter(~self._is_near(median)), batch, median=median
            )
        super().apply(
            batch_df.filter(self._is_near(self._waiting.progress["median"])), batch
        )

    def _is_near(self, epoch_seconds: int | None) -> Column:
        median_ts = timestamp_seconds(lit(epoch_seconds or 0))
        return col("timestamp").between(
            median_ts - self._lateness, median_ts + self._lateness
        )

    def read(self) -> DataFrame:
        counts = self._counts.read().unionByName(
            _to_bucket_counts(self._sent.unseen(self._waiting.read()))
        )
        return _select_displayed_buckets(
            counts.groupBy(*_BUCKET_SCHEMA.names).agg(F.sum("events").alias("events"))
        )
