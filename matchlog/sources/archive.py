"""Archive of raw match documents, preserving fields that the schemas do not define."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from matchlog.schemas import TIMESTAMP, LONG, STRING, struct
from matchlog.session import run_concurrently
from matchlog.sources.documents import MATCH_ID_SCHEMA, with_document
from matchlog.sources.scratch import materialize
from matchlog.sources.tables import KeyedTable, TableLayout, id_range_partition_sql

# Fallback archive key for documents with no match id.
UNKNOWN_MATCH = "unknown"

_MATCH_PARTITIONING = id_range_partition_sql("try_cast(archive_key AS BIGINT)")
_DOCUMENTS_LAYOUT = TableLayout(
    struct(archive_key=STRING, response_id=LONG, fetched_at=TIMESTAMP, body=STRING),
    partition_by=_MATCH_PARTITIONING,
    keys=["archive_key"],
    order=["fetched_at", "response_id"],
)
_RECEIPTS_LAYOUT = TableLayout(
    struct(archive_key=STRING, response_id=LONG),
    partition_by=_MATCH_PARTITIONING,
    keys=["archive_key", "response_id"],
    order=["response_id"],
)


class Archive:
    """Stores the latest raw document for each match, unmodified.

    Archived response ids are tracked, so reprocessing a response does not increase the fetch count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._documents = KeyedTable(spark, f"{path}/documents", _DOCUMENTS_LAYOUT)
        self._receipts = KeyedTable(spark, f"{path}/receipts", _RECEIPTS_LAYOUT)

    def file(self, documents: DataFrame) -> None:
        """Upsert documents with columns ``match_id``, ``response_id``, ``fetched_at`` and ``body``."""
        archive_key = coalesce(col("match_id").cast("string"), lit(UNKNOWN_MATCH))
        keyed = documents.withColumn("archive_key", archive_key)
        tables = (self._receipts, self._documents)
        run_concurrently(
            keyed.sparkSession, *(partial(table.upsert, keyed) for table in tables)
        )

    def read(self) -> DataFrame:
        """Return one row per match with its latest document and fetch count (``fetches``)."""
        fetch_counts = (
            self._receipts.read()
            .groupBy("archive_key")
            .agg(count("*").alias("fetches"))
        )
        joined = self._documents.read().join(fetch_counts, "archive_key", "left")
        return joined.select(
            "archive_key", "response_id", "fetched_at", "fetches", "body"
        )


def archive_raw_matches(responses: DataFrame, archive: Archive) -> None:
    """Archive each valid document in ``responses``, keyed by the match id in its body."""
    valid_responses = with_document(responses, MATCH_ID_SCHEMA).filter(
        "document IS NOT NULL"
    )
    documents = valid_responses.select(
        "document.match_id", "response_id", "fetched_at", "body"
    )
    archive.file(materialize(documents, "documents"))
