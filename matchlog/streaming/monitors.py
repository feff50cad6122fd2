"""Streaming jobs that monitor data collection for incomplete matches and unanswered requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    expr,
    greatest,
    least,
    size,
    unix_micros,
    when,
)

from matchlog.functions.game import SLOTS
from matchlog.operators.latest import filter_not_null
from matchlog.operators.listings import BATCH_SIZE
from matchlog.schemas import (
    EVENT_KEY,
    EVENT_LOG,
    TIMESTAMP,
    INT,
    LONG,
    MATCH_LISTINGS,
    MATCH_RESPONSES,
    struct,
    subset,
)
from matchlog.session import cached
from matchlog.sources.documents import is_successful_response
from matchlog.sources.event_log import decode_events
from matchlog.sources.tables import (
    BatchId,
    KeyedTable,
    TableLayout,
    Table,
    id_range_partition_sql,
)
from matchlog.streaming.job import StreamJob

FETCH_DEADLINE = timedelta(minutes=5)

_SLOT_ARRIVAL_COLUMNS = {slot: f"slot_{slot}_at" for slot in SLOTS}
_FETCHES_LAYOUT = TableLayout(
    struct(
        match_id=LONG,
        timestamp=TIMESTAMP,
        records=LONG,
        **dict.fromkeys(_SLOT_ARRIVAL_COLUMNS.values(), TIMESTAMP),
    ),
    partition_by=id_range_partition_sql("match_id"),
    keys=["match_id", "timestamp"],
    totals={"records": "sum(records)"}
    | {column: f"min({column})" for column in _SLOT_ARRIVAL_COLUMNS.values()},
)

_REQUEST_KEY = ["run_id", "match_id"]
_LISTING_ENTRY_SCHEMA = subset(MATCH_LISTINGS, "run_id", "pos", "match_id")
_ATTEMPT_SCHEMA = subset(
    MATCH_RESPONSES, "run_id", "requested_id", "fetched_at", "http_status"
)
_ARRIVALS_LAYOUT = TableLayout(
    struct(MATCH_LISTINGS, fetched_at=TIMESTAMP, http_status=INT),
    id_range_partition_sql("run_id"),
)
_FETCH_STATUS_LAYOUT = TableLayout(
    struct(_LISTING_ENTRY_SCHEMA, attempts=LONG, answered_at=TIMESTAMP),
    partition_by=id_range_partition_sql("run_id"),
    keys=["run_id", "pos"],
    order=["attempts"],
)


class MatchAssemblyJob(StreamJob):
    """Reassembles each match fetch from its per-player log messages."""

    name = "assembly"
    inputs = (EVENT_LOG,)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._fetches = KeyedTable(spark, f"{root}/assembled_fetches", _FETCHES_LAYOUT)

    def prepare(self, log: DataFrame) -> DataFrame:
        events = filter_not_null(
            decode_events(log, [*EVENT_KEY, "timestamp"]), "match_id", "timestamp"
        )
        return events.filter(col("player_slot").isin(*SLOTS)).selectExpr(
            "match_id",
            "timestamp",
            "1 AS records",
            *[
                f"if(player_slot = {slot}, appended_at, NULL) AS {column}"
                for slot, column in _SLOT_ARRIVAL_COLUMNS.items()
            ],
        )

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        with cached(batch_df):
            self._fetches.upsert(batch_df, batch)

    def read(self) -> DataFrame:
        """Return one row per fetch with its missing slots, or completion time if all ten arrived."""
        missing_exprs = [
            f"nvl2({column}, NULL, '{slot}')"
            for slot, column in _SLOT_ARRIVAL_COLUMNS.items()
        ]
        missing_slots = array_compact(array(*map(expr, missing_exprs)))
        arrival_cols = _SLOT_ARRIVAL_COLUMNS.values()
        return self._fetches.read().select(
            "match_id",
            "timestamp",
            "records",
            (len(SLOTS) - size(missing_slots)).alias("slots"),
            array_join(missing_slots, ",").alias("missing_slots"),
            least(*arrival_cols).alias("first_at"),
            when(size(missing_slots) == 0, greatest(*arrival_cols)).alias(
                "completed_at"
            ),
        )


class FetchDeadlinesJob(StreamJob):
    """Joins match listings to their responses, regardless of which arrives first.

    Every input row is stored, and the status of each listing entry affected by a micro-batch is
    recomputed from its full history.
    """

    name = "deadlines"
    inputs = (MATCH_LISTINGS, _ATTEMPT_SCHEMA)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._arrivals = Table(spark, f"{root}/request_arrivals", _ARRIVALS_LAYOUT)
        self._answers = KeyedTable(
            spark, f"{root}/request_answers", _FETCH_STATUS_LAYOUT
        )

    def prepare(self, listings: DataFrame, responses: DataFrame) -> DataFrame:
        entries = filter_not_null(listings, "match_id").filter(col("pos") < BATCH_SIZE)
        attempts = responses.selectExpr(
            "run_id", "requested_id AS match_id", "fetched_at", "http_status"
        )
        return entries.unionByName(attempts, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        self._arrivals.append(batch_df, batch)
        self._arrivals.compact()
        partitions, range_filter = self._arrivals.locate(batch_df, "run_id")
        history = self._arrivals.read(partitions).filter(range_filter)
        entries = (
            filter_not_null(history, "pos")
            .select(*MATCH_LISTINGS.names)
            .join(batch_df, _REQUEST_KEY, "semi")
        )
        attempts = filter_not_null(history, "fetched_at").select(
            *_REQUEST_KEY, "fetched_at", "http_status"
        )
        latency_micros = unix_micros("fetched_at") - unix_micros("listed_at")
        within_deadline = latency_micros.between(
            0, FETCH_DEADLINE // timedelta(microseconds=1)
        )
        # Unlike an outer join, an inner join can split skewed keys (requests with many attempts).
        statuses = (
            entries.join(attempts, _REQUEST_KEY)
            .filter(within_deadline)
            .unionByName(entries, allowMissingColumns=True)
            .groupBy(*_LISTING_ENTRY_SCHEMA.names)
            .agg(
                count("fetched_at").alias("attempts"),
                F.min(when(is_successful_response(), col("fetched_at"))).alias(
                    "answered_at"
                ),
            )
        )
        with cached(statuses):
            self._answers.upsert(statuses, batch)

    def read(self) -> DataFrame:
        """Return each entry's ``outcome`` by the deadline: ``answered``, ``failed`` or ``silent``."""
        outcome = (
            when(col("answered_at").isNotNull(), "answered")
            .when(col("attempts") > 0, "failed")
            .otherwise("silent")
        )
        return self._answers.read().withColumn("outcome", outcome)
