"""The keyed event table partitioned by date, for queries that filter by time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from matchlog.functions.clock import utc_date
from matchlog.functions.game import count_wins
from matchlog.operators.latest import get_latest_events, filter_not_null
from matchlog.operators.sieve import find_duplicate_keys, split_by_bloom_filter
from matchlog.schemas import DATE, EVENT_KEY, PLAYER_EVENTS, struct, subset
from matchlog.sources.scratch import materialize, release
from matchlog.sources.tables import (
    KeyedTable,
    TableLayout,
    Table,
    id_range_partition_sql,
)

_EVENTS_LAYOUT = TableLayout(
    struct(PLAYER_EVENTS, event_date=DATE), partition_by="event_date"
)
_INDEX_LAYOUT = TableLayout(
    subset(_EVENTS_LAYOUT.schema, *EVENT_KEY, "event_date"),
    partition_by=id_range_partition_sql("match_id"),
    keys=[*EVENT_KEY, "event_date"],
    order=["event_date"],
)


class DailyEvents:
    """One row per match and slot, partitioned by the UTC date of its latest version.

    A refetch can move an event to another date. An index, partitioned by match, records the dates
    on which each key has appeared, so a batch reads only the partitions it may affect.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = Table(spark, f"{root}/daily_events", _EVENTS_LAYOUT)
        self._index = KeyedTable(spark, f"{root}/daily_events_index", _INDEX_LAYOUT)

    def apply(self, batch: DataFrame) -> set[str]:
        """Upsert a batch of the event history and return the dates of the rewritten partitions.

        The index is written first, so an interruption only leaves harmless extra dates in it. Only
        rows whose key may have multiple versions are deduplicated; the rest are written directly.
        """
        incoming = filter_not_null(batch, *EVENT_KEY).withColumn(
            "event_date", utc_date("timestamp")
        )
        index_rows = self._index.read(self._index.upsert(incoming))
        key_columns = list(EVENT_KEY)
        if not self.table.version:
            possible_duplicates, unique_rows = split_by_bloom_filter(
                incoming, find_duplicate_keys(incoming.select(key_columns))
            )
            return self.table.append(
                get_latest_events(possible_duplicates).unionByName(unique_rows)
            )
        candidate_partitions = self.table.partition_counts(
            index_rows.join(incoming, key_columns, "semi")
        )
        existing = self.table.read(candidate_partitions).selectExpr(
            *key_columns, "struct(event_id, event_date) AS old"
        )
        all_keys = incoming.select(key_columns).union(existing.select(key_columns))
        duplicate_keys = materialize(find_duplicate_keys(all_keys), "repeated")
        possible_duplicates, unique_rows = split_by_bloom_filter(
            incoming, duplicate_keys
        )
        newer_rows = possible_duplicates.join(existing, key_columns, "left").filter(
            "old IS NULL OR event_id > old.event_id"
        )
        upserts = materialize(get_latest_events(newer_rows), "winners")
        old_and_new_dates_sql = (
            "explode(array(event_date, nvl2(old, old.event_date, event_date)))"
        )
        changed_dates = upserts.selectExpr(f"{old_and_new_dates_sql} AS event_date")
        affected_partitions = set(
            self.table.partition_counts(
                changed_dates.union(unique_rows.select("event_date"))
            )
        )
        if affected_partitions:
            replaced_keys = filter_not_null(upserts, "old").select(key_columns)
            possibly_replaced, unchanged = split_by_bloom_filter(
                self.table.read(affected_partitions), replaced_keys
            )
            retained = possibly_replaced.join(replaced_keys, key_columns, "anti")
            merged = retained.unionByName(upserts.drop("old")).unionByName(unique_rows)
            self.table.overwrite(merged, affected_partitions, unmoved=unchanged)
        release(duplicate_keys, upserts)
        return affected_partitions

    def summary(self) -> DataFrame:
        """Return event, match and win counts for every date that has ever had an event.

        ``moved_out`` counts the keys seen on that date whose latest version is on another date.
        """
        match_counts = (
            self.table.read()
            .groupBy("event_date", "match_id")
            .agg(count("*").alias("events"), count_wins().alias("wins"))
        )
        indexed_keys = self._index.read().select("event_date", lit(1).alias("keys"))
        event_count = zeroifnull(F.sum("events"))
        return (
            match_counts.unionByName(indexed_keys, allowMissingColumns=True)
            .groupBy("event_date")
            .agg(
                event_count.alias("events"),
                count("match_id").alias("matches"),
                zeroifnull(F.sum("wins")).alias("wins"),
                (count("keys") - event_count).alias("moved_out"),
            )
        )
