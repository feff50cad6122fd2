"""Join each collector run's match listing to the documents that it fetched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when, zeroifnull

from matchlog.operators.latest import latest, top_per_key
from matchlog.sources.documents import (
    MATCH_ID_SCHEMA,
    is_successful_response,
    with_document,
)
from matchlog.sources.scratch import materialize

# The number of listed matches that a run requests.
BATCH_SIZE = 50

_REQUEST_KEY = ["run_id", "requested_id"]


def select_match_batch(listings: DataFrame, n: int = BATCH_SIZE) -> DataFrame:
    """Select each run's first ``n`` listed entries; duplicate and null ids count toward ``n``."""
    return top_per_key(listings, ["run_id"], ["pos"], n).select(
        "run_id", "pos", "match_id"
    )


def resolve_match_details(batch: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each listed entry to its latest response in the same run and parse the ``document``.

    The listed id is renamed to ``requested_id``. ``document`` is null for entries that failed.
    """
    entries = batch.withColumnRenamed("match_id", "requested_id")
    latest_responses = latest(responses, _REQUEST_KEY, ["response_id"])
    # Response bodies are far larger than their file sizes suggest, so they must not be broadcast.
    return with_document(
        entries.join(latest_responses.hint("merge"), _REQUEST_KEY, "left")
    )


def resolve_listed_matches(batch: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each listed entry by its collection outcome.

    The run's latest response for the match determines ``outcome``: ``no_response``,
    ``http_error``, ``bad_body`` or ``collected``. ``refetch`` flags a match that an earlier entry
    already collected. Response bodies are validated map-side and never shuffled.
    """
    by_request = (
        with_document(responses, MATCH_ID_SCHEMA)
        .groupBy("run_id", col("requested_id").alias("match_id"))
        .agg(
            count("*").alias("attempts"),
            F.max("response_id").alias("response_id"),
            max_by(is_successful_response(), "response_id").alias("answered"),
            max_by(col("document").isNotNull(), "response_id").alias("collected"),
        )
    )
    entries = materialize(
        batch.join(by_request, ["run_id", "match_id"], "left"), "entries"
    )
    position = struct("run_id", "pos")
    first_fetches = (
        entries.filter("collected")
        .groupBy("match_id")
        .agg(F.min(position).alias("first"))
    )
    outcome = (
        when(col("collected"), "collected")
        .when(col("answered"), "bad_body")
        .when(col("response_id").isNotNull(), "http_error")
        .otherwise("no_response")
    )
    is_refetch = col("collected") & (position > col("first"))
    return entries.join(first_fetches, "match_id", "left").select(
        "run_id",
        "pos",
        "match_id",
        zeroifnull("attempts").alias("attempts"),
        "response_id",
        outcome.alias("outcome"),
        is_refetch.eqNullSafe(True).alias("refetch"),
    )
