"""Parse raw match documents from JSON files or match service responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from matchlog.functions.strict_json import with_json_struct
from matchlog.schemas import MATCH, subset

HTTP_OK = 200

MATCH_ID_SCHEMA = subset(MATCH, "match_id")


def is_successful_response() -> Column:
    """Return a null-safe predicate that is true for HTTP 200 responses."""
    return col("http_status").eqNullSafe(HTTP_OK)


def with_document(responses: DataFrame, schema: StructType = MATCH) -> DataFrame:
    """Add ``document``, null unless the request succeeded with a complete, non-empty object."""
    has_field = col("body").rlike(r'\A\s*\{\s*"')
    json_text = when(is_successful_response() & has_field, col("body"))
    return with_json_struct(responses, "document", json_text, schema)


def parse_match_documents(raw_df: DataFrame) -> DataFrame:
    """Replace the ``body`` column with a ``readable`` flag and the parsed match fields.

    A body is readable if it is one complete JSON object. Missing fields and type mismatches
    become null, and no defaults are applied.
    """
    parsed_df = with_json_struct(raw_df, "document", col("body"), MATCH)
    is_readable = col("document").isNotNull().alias("readable")
    return parsed_df.select("*", is_readable, "document.*").drop("body", "document")


def read_raw_matches(
    spark: SparkSession, path: str, one_per_file: bool = True
) -> DataFrame:
    """Read match documents from JSON files into the structure of the landing table.

    Each file contains either one document, which may be pretty-printed, or JSON Lines.
    ``fetched_at`` is the file's modification time, and ``fetch_id`` is a content hash used only
    as a tiebreaker.
    """
    raw_df = spark.read.text(path, wholetext=one_per_file).selectExpr(
        "_metadata.file_path AS source_file",
        "xxhash64(value) AS fetch_id",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )
    return parse_match_documents(raw_df)
