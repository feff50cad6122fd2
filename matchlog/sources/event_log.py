"""Read and write the event log: keyed JSON messages in a Kafka topic or an equivalent table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    pmod,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from matchlog.functions.clock import format_iso, parse_iso
from matchlog.functions.game import spelled
from matchlog.functions.rounding import is_finite
from matchlog.functions.strict_json import with_json_struct
from matchlog.operators.skew import partitions_for
from matchlog.schemas import EVENT, EVENT_COLUMNS, EVENT_LOG, STRING, struct, subset
from matchlog.sources.tables import BatchId, TableLayout, Table

LOG_PARTITIONS = 3
KAFKA_SCHEME = "kafka://"

# Schema of an event as serialized in a message.
WIRE_EVENT = struct(EVENT, timestamp=STRING)

_MIN_RECORDS_PER_TASK = 2000
_ROW_IDS_PER_TASK = 1 << 33


def message_text() -> Column:
    """Decode a record's value as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("value").cast("string"))


def decode_events(
    log_df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Replace ``key`` and ``value`` with a ``malformed`` flag and the event columns."""
    return with_events(log_df, columns).drop("key", "value")


def with_events(log_df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Add a ``malformed`` flag and the event columns to log records, preserving every row.

    A record is malformed, and all its event columns are null, unless its value is one complete
    JSON object. Selecting fewer ``columns`` lets the parser skip the other fields.
    """
    parsed_df = with_json_struct(
        log_df, "event", message_text(), subset(WIRE_EVENT, *columns)
    )
    events = parsed_df.selectExpr(
        "* EXCEPT (event)", "event IS NULL AS malformed", "event.*"
    )
    if "timestamp" in columns:
        return events.withColumn("timestamp", parse_iso(col("timestamp")))
    return events


def encode_events(events: DataFrame) -> DataFrame:
    """Replace the event columns with a UTF-8 encoded message ``key`` and ``value``.

    The key is the match id, which keeps a match in one partition. Nulls are written explicitly.
    A non-finite ``kda`` is also written as null because JSON cannot represent it as a number.
    """
    wire_df = events.withColumns(
        {
            "timestamp": format_iso("timestamp"),
            "kda": when(is_finite("kda"), col("kda")),
        }
    )
    value = to_json(F.struct(*EVENT_COLUMNS), {"ignoreNullFields": "false"})
    message_columns = {
        "key": spelled("match_id").cast("binary"),
        "value": value.cast("binary"),
    }
    return wire_df.withColumns(message_columns).drop(*EVENT_COLUMNS)


def open_log(spark: SparkSession, path: str, order_schema: StructType) -> Table:
    """Open the log table at ``path``, whose records also store the ``order_schema`` columns."""
    return Table(spark, path, TableLayout(struct(EVENT_LOG, order_schema)))


def append_events(
    events: DataFrame,
    path: str,
    order_by: Sequence[str],
    batch_id: BatchId | None = None,
    partitions: int = LOG_PARTITIONS,
) -> Table:
    """Append events to the log table at ``path`` and return it. Idempotent per ``batch_id``.

    Offsets increase with the ``order_by`` columns, which identify an event and are stored with its
    record. Each task assigns offsets from its own range, so they are not contiguous. The events
    are counted and sampled before they are sorted, so pass a materialized or cached DataFrame.
    """
    spark = events.sparkSession
    log = open_log(spark, path, subset(events.schema, *order_by))
    if log.has_applied(batch_id):
        return log
    count = events.count()
    base_offset = log.progress.get("next_offset", 0)
    tasks = partitions_for(spark, count, _MIN_RECORDS_PER_TASK)
    partitions = log.progress.get("partitions", partitions)
    row_index_sql = f"monotonically_increasing_id() % {_ROW_IDS_PER_TASK}"
    log_columns = {
        "log_partition": pmod(F.hash(spelled("match_id")), partitions),
        "log_offset": expr(
            f"{base_offset}L + {count}L * spark_partition_id() + {row_index_sql}"
        ),
        "appended_at": current_timestamp(),
    }
    sorted_df = events.repartitionByRange(tasks, *order_by).sortWithinPartitions(
        *order_by
    )
    records = encode_events(sorted_df.withColumns(log_columns))
    log.append(
        records,
        batch_id,
        next_offset=base_offset + count * tasks,
        partitions=partitions,
    )
    log.compact()
    return log


def append_events_after(
    df: DataFrame, path: str, order_by: Sequence[str], max_id: int
) -> Table:
    """Append events above the log's high-water mark for the increasing id ``order_by[0]``.

    ``max_id`` is the highest id being processed. Rerunning a job after its input has grown
    therefore appends only the new events.
    """
    log = open_log(df.sparkSession, path, subset(df.schema, *order_by))
    id_column = order_by[0]
    if id_column in log.progress:
        df = df.filter(col(id_column) > log.progress[id_column])
    return append_events(df, path, order_by, BatchId(id_column, max_id))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed event log. Requires Spark's Kafka connector on the classpath."""

    servers: str
    topic: str

    @classmethod
    def from_address(cls, address: str) -> "KafkaTopic":
        """Parse an address like ``kafka://broker1:9092,broker2:9092/match-events``."""
        servers, _, topic = address.removeprefix(KAFKA_SCHEME).partition("/")
        if not servers or not topic:
            raise ValueError(f"expected {KAFKA_SCHEME}SERVERS/TOPIC, got {address}")
        return cls(servers, topic)

    def read_options(self) -> dict[str, str]:
        """Return reader options that start at the earliest offsets and tolerate data loss."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }

    @staticmethod
    def as_log(messages: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to the event log schema."""
        renames = {
            "offset": "log_offset",
            "partition": "log_partition",
            "timestamp": "appended_at",
        }
        return messages.withColumnsRenamed(renames).select(*EVENT_LOG.names)

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read the topic's records using at least one task per core."""
        reader = (spark.readStream if streaming else spark.read).format("kafka")
        tasks = spark.sparkContext.defaultParallelism
        return self.as_log(
            reader.options(minPartitions=tasks, **self.read_options()).load()
        )

    def send(self, events: DataFrame) -> None:
        """Send events to the topic with at-least-once delivery."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        encode_events(events).select("key", "value").write.format("kafka").options(
            **options
        ).save()


def read_event_log(spark: SparkSession, source: str) -> DataFrame:
    """Read all records from a ``kafka://`` address, a log table or plain Parquet files."""
    if source.startswith(KAFKA_SCHEME):
        return KafkaTopic.from_address(source).read(spark)
    try:
        return Table(spark, source).read().select(*EVENT_LOG.names)
    except FileNotFoundError:
        return spark.read.schema(EVENT_LOG).parquet(source)
