"""Base class and shared utilities for streaming jobs.

A watermark bounds Spark's state by dropping late rows, but events can arrive days late and must
still be counted. These jobs therefore keep long-lived state in partitioned tables, and each
micro-batch accesses only the partitions that it has rows for.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchlog.plans.retention import clear_superseded
from matchlog.schemas import LONG, struct
from matchlog.session import overridden
from matchlog.sources.tables import BatchId, TableLayout, Table, id_range_partition_sql

MAX_FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder, reading at most ``max_files`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


class StreamJob(ABC):
    """A streaming job that updates tables under ``root`` and resumes from its checkpoint there.

    Spark retries the last micro-batch after a failure, so ``apply`` must be idempotent.

    Attributes:
        inputs: The schema that the job reads from each input stream.
        settings: Spark settings scoped to this job's query, such as state store sizing.
    """

    name: ClassVar[str]
    inputs: ClassVar[Sequence[StructType]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.settings: dict[str, str | int] = {}

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation whose output is passed to ``apply``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: BatchId) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        clear_every: int | None = None,
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``, or if unset, process available data and stop.

        If ``clear_every`` is set, table versions under the root that this process has superseded
        are deleted every ``clear_every`` micro-batches. The process must then run no other job on
        that root.
        """

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            self.apply(batch_df, BatchId(self.name, batch_number))
            if clear_every and (batch_number + 1) % clear_every == 0:
                clear_superseded(self.spark, self.root)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.root}/checkpoints/{self.name}")
            .trigger(**trigger)
        )
        # A query copies the session settings when it starts, so a temporary override is enough.
        with overridden(self.spark, self.settings):
            return writer.start()


class DeduplicationStore:
    """Stores every key a stream has seen, to detect duplicates no matter how late they arrive.

    The key must include ``match_id``; a batch is checked only against its own ``match_id`` range.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: StructType):
        self._identity = F.struct(*key_schema.names).alias("identity")
        layout = TableLayout(
            struct(key_schema, batch=LONG), id_range_partition_sql("match_id")
        )
        self._table = Table(spark, path, layout)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys in ``df`` that have not been recorded."""
        partitions, range_filter = self._table.locate(df, "match_id")
        return self._besides(df, self._table.read(partitions).filter(range_filter))

    def _besides(self, df: DataFrame, seen_keys: DataFrame) -> DataFrame:
        distinct_keys = df.select(self._identity).distinct()
        return distinct_keys.join(
            seen_keys.select(self._identity), "identity", "anti"
        ).select("identity.*")

    def admit(self, df: DataFrame, batch: BatchId) -> DataFrame:
        """Record the keys in ``df`` and return the distinct keys first seen in this batch.

        Key comparison is null-safe. Retrying the batch returns the same rows.
        """
        partitions, range_filter = self._table.locate(df, "match_id")
        new_keys = self._besides(df, self._table.read(partitions).filter(range_filter))
        self._table.append(new_keys.withColumn("batch", lit(batch.number)), batch)
        self._table.compact()
        return (
            self._table.read(partitions)
            .filter(col("batch") == batch.number)
            .drop("batch")
        )
