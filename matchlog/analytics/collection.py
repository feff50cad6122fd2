"""Collector monitoring: request reliability, the refetch queue and event log delivery."""

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    col,
    count,
    count_if,
    max_by,
    min_by,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from matchlog.functions.clock import utc_date
from matchlog.functions.game import NO_HERO, SLOTS, spelled
from matchlog.operators.latest import filter_not_null
from matchlog.schemas import BOOLEAN, PLAYER, struct, subset
from matchlog.sources.documents import is_successful_response, with_document
from matchlog.sources.event_log import with_events

_COMPLETENESS_SCHEMA = struct(
    radiant_win=BOOLEAN, players=ArrayType(subset(PLAYER, "hero_id"))
)


def request_reliability_daily(responses: DataFrame) -> DataFrame:
    """Aggregate request attempts, errors and outcomes by request start date.

    A request covers all attempts to fetch one match in one run. It is ``recovered`` if its first
    attempt failed and its last succeeded, and ``abandoned`` if its last failed.
    """
    status = col("http_status")
    error_conditions = {
        "rate_limited": status == HTTPStatus.TOO_MANY_REQUESTS.value,
        "not_found": status == HTTPStatus.NOT_FOUND.value,
        "server_errors": status >= HTTPStatus.INTERNAL_SERVER_ERROR.value,
        "timeouts": status.isNull(),
    }
    requests = responses.groupBy("run_id", "requested_id").agg(
        F.min("fetched_at").alias("began_at"),
        count("*").alias("attempts"),
        *[
            count_if(condition).alias(name)
            for name, condition in error_conditions.items()
        ],
        min_by(is_successful_response(), "response_id").alias("first_worked"),
        max_by(is_successful_response(), "response_id").alias("last_worked"),
    )
    return requests.groupBy(utc_date("began_at").alias("request_date")).agg(
        count("*").alias("requests"),
        *[F.sum(name).alias(name) for name in ("attempts", *error_conditions)],
        count_if(col("last_worked") & ~col("first_worked")).alias("recovered"),
        count_if(~col("last_worked")).alias("abandoned"),
    )


def refetch_queue(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the listed matches that need refetching, each with a ``reason``.

    A match was ``never_requested``, has ``no_document`` despite attempts, or its latest document
    has ``missing_players`` or an ``unknown_winner``.
    """
    heroes = array_remove(array_compact("document.players.hero_id"), NO_HERO)
    summary = F.struct(
        "fetched_at",
        "response_id",
        zeroifnull(array_size(heroes)).alias("picks"),
        "document.radiant_win",
    )
    parsed_responses = with_document(responses, _COMPLETENESS_SCHEMA).select(
        col("requested_id").alias("match_id"),
        "response_id",
        when(col("document").isNotNull(), summary).alias("usable"),
    )
    matches = (
        filter_not_null(listings, "match_id")
        .unionByName(parsed_responses, allowMissingColumns=True)
        .groupBy("match_id")
        .agg(
            F.max("listed_at").alias("last_listed_at"),
            count("response_id").alias("attempts"),
            F.max("usable").alias("latest"),
        )
    )
    reason = (
        when(col("attempts") == 0, "never_requested")
        .when(col("latest").isNull(), "no_document")
        .when(col("latest.picks") < len(SLOTS), "missing_players")
        .when(col("latest.radiant_win").isNull(), "unknown_winner")
    )
    queue = matches.select(
        "match_id", reason.alias("reason"), "attempts", "last_listed_at"
    )
    return filter_not_null(queue, "reason", "last_listed_at")


def log_delivery_daily(log: DataFrame, late_threshold: int = 3600) -> DataFrame:
    """Count total, malformed, miskeyed and late records per log partition and day.

    A record is ``miskeyed`` if its key is not its match ID, and ``late`` if it was appended more
    than ``late_threshold`` seconds after its event time. Delays show what a watermark would drop.
    """
    delay = unix_seconds("appended_at") - unix_seconds("timestamp")
    has_valid_key = col("key").eqNullSafe(spelled("match_id").cast("binary"))
    return (
        with_events(log, ["match_id", "timestamp"])
        .groupBy("log_partition", utc_date("appended_at").alias("log_date"))
        .agg(
            count("*").alias("records"),
            count_if("malformed").alias("malformed"),
            count_if(~col("malformed") & ~has_valid_key).alias("miskeyed"),
            count_if(delay > late_threshold).alias("late"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
