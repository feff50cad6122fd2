"""Streaming jobs that ingest documents and log messages into the stores."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from matchlog.functions.game import count_wins
from matchlog.operators.flatten import FETCH_ORDER_SCHEMA, flatten_fetches
from matchlog.operators.latest import deduplicate_by_key
from matchlog.plans.stores import Stores
from matchlog.schemas import (
    EVENT,
    EVENT_LOG,
    LOG_ORDER,
    MATCH_DOCUMENTS,
    struct,
    subset,
)
from matchlog.session import cached, run_concurrently
from matchlog.sources.event_log import append_events, open_log, with_events
from matchlog.sources.serving import (
    EVENTS_LAYOUT,
    expand_version_columns,
    upsert_events,
)
from matchlog.sources.tables import (
    BatchId,
    KeyedTable,
    TableLayout,
    Table,
    id_range_partition_sql,
)
from matchlog.streaming.job import DeduplicationStore, StreamJob

logger = logging.getLogger(__name__)

_ARCHIVE_LAYOUT = TableLayout(
    MATCH_DOCUMENTS,
    id_range_partition_sql("match_id"),
    keys=["match_id"],
    order=["fetch_id"],
)
_HISTORY_LAYOUT = TableLayout(
    struct(FETCH_ORDER_SCHEMA, EVENT),
    id_range_partition_sql("fetch_id"),
    keys=FETCH_ORDER_SCHEMA.names,
    order=["fetch_id"],
)


class FlattenDocumentsJob(StreamJob):
    """Flattens incoming match documents into an event history with one row per fetch and player."""

    name = "flatten"
    inputs = (MATCH_DOCUMENTS,)

    def __init__(self, spark: SparkSession, root: str, heroes: DataFrame):
        super().__init__(spark, root)
        self._heroes = heroes
        self._history = KeyedTable(spark, f"{root}/event_history", _HISTORY_LAYOUT)

    def prepare(self, documents: DataFrame) -> DataFrame:
        return flatten_fetches(documents, self._heroes)

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        self._history.upsert(batch_df, batch)

    def read(self) -> DataFrame:
        return self._history.read()


class DocumentIngestJob(StreamJob):
    """Fans out each incoming fetch exactly once to the archive, log and keyed event table."""

    name = "ingest"
    inputs = (MATCH_DOCUMENTS,)

    def __init__(self, spark: SparkSession, root: str, heroes: DataFrame):
        super().__init__(spark, root)
        self._heroes = heroes
        self._stores = Stores(root)
        self._archive = KeyedTable(
            spark, f"{self._stores.archive}/landed", _ARCHIVE_LAYOUT
        )
        fetch_key_schema = subset(MATCH_DOCUMENTS, "fetch_id", "match_id")
        self._fetches = DeduplicationStore(spark, f"{root}/fetches", fetch_key_schema)

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        run_concurrently(
            self.spark,
            lambda: self._archive.upsert(batch_df, batch),
            lambda: self._store_events(batch_df, batch),
        )

    def _store_events(self, batch_df: DataFrame, batch: BatchId) -> None:
        new_fetches = self._fetches.admit(batch_df, batch)
        documents = deduplicate_by_key(batch_df, "fetch_id").join(
            new_fetches, "fetch_id", "semi"
        )
        with cached(flatten_fetches(documents, self._heroes)) as events:
            run_concurrently(
                self.spark,
                lambda: append_events(
                    events, self._stores.log, FETCH_ORDER_SCHEMA.names, batch
                ),
                lambda: upsert_events(
                    events,
                    self._stores.events,
                    FETCH_ORDER_SCHEMA.names,
                    "ingest",
                    batch,
                ),
            )

    def read(self) -> DataFrame:
        """Summarise the contents of the three stores per match."""
        archived = self._archive.read().select("match_id", "fetch_id")
        log = open_log(self.spark, self._stores.log, FETCH_ORDER_SCHEMA).read()
        logged = log.selectExpr(
            "try_cast(string(key) AS BIGINT) AS match_id", "log_offset"
        )
        events_table = KeyedTable(self.spark, self._stores.events, EVENTS_LAYOUT)
        known_heroes = self._heroes.select("hero_id", lit(True).alias("listed"))
        stored = events_table.read().join(known_heroes, "hero_id", "left")
        stored = stored.select("match_id", "doc_id", "kills", "result", "listed")
        return (
            archived.unionByName(logged, allowMissingColumns=True)
            .unionByName(stored, allowMissingColumns=True)
            .groupBy("match_id")
            .agg(
                F.max("fetch_id").alias("archived_fetch_id"),
                count("log_offset").alias("logged_events"),
                count("doc_id").alias("stored_events"),
                zeroifnull(F.sum("kills")).alias("stored_kills"),
                count_wins().alias("stored_wins"),
                (count("doc_id") - count("listed")).alias("unknown_heroes"),
            )
        )


class EventUpsertJob(StreamJob):
    """Upserts log events into the keyed event table and quarantines malformed records."""

    name = "upsert"
    inputs = (EVENT_LOG,)

    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        stores = Stores(self.root)
        quarantine = Table(self.spark, stores.quarantine, TableLayout(EVENT_LOG))
        with cached(with_events(batch_df)) as records:
            counts = records.selectExpr(
                "count_if(NOT malformed) AS accepted",
                "count_if(malformed) AS malformed",
            ).first()
            valid_records = records.filter("NOT malformed")
            run_concurrently(
                self.spark,
                lambda: upsert_events(
                    valid_records, stores.events, LOG_ORDER, "stream", batch
                ),
                lambda: quarantine.append(records.filter("malformed"), batch),
            )
        quarantine.compact()
        logger.info("streamed events of batch %d: %s", batch.number, counts.asDict())

    def read(self) -> DataFrame:
        """Return the events whose last writer was this job, with their log positions."""
        events = KeyedTable(self.spark, Stores(self.root).events, EVENTS_LAYOUT).read()
        return expand_version_columns(
            events.filter("writer = 'stream'"), subset(EVENT_LOG, *LOG_ORDER)
        )
