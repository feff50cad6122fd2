"""Ingestion queries: listings, raw documents, flattening and the event log."""

from pyspark.sql import DataFrame, SparkSession

from matchlog.analytics import collection, intake
from matchlog.operators import flatten, listings, log_lines, stats
from matchlog.operators.latest import deduplicate_by_key
from matchlog.schemas import EVENT_COLUMNS
from matchlog.sources import documents, event_log
from matchlog.sources.landing import Landing, repartition_small_input
from matchlog.sources.scratch import materialize, new_scratch_path


def select_match_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the listed matches that each collector run requests."""
    return listings.select_match_batch(Landing(spark, data_dir).match_listings())


def resolve_listed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested match's collection status, with the reason if it was not collected."""
    responses = repartition_small_input(Landing(spark, data_dir).match_responses())
    return listings.resolve_listed_matches(
        select_match_batch(spark, data_dir), responses
    )


def parse_match_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each successful response into match-level fields, a player count and total kills."""
    responses = (
        Landing(spark, data_dir)
        .match_responses()
        .filter(documents.is_successful_response())
    )
    parsed = documents.parse_match_documents(
        repartition_small_input(responses.select("response_id", "body"))
    )
    return parsed.selectExpr(
        "* EXCEPT (players)",
        "array_size(players) AS player_count",
        "aggregate(array_compact(players.kills), bigint(NULL), (sum, kills) -> nvl(sum, 0) + kills)"
        " AS total_kills",
    )


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten match documents into one enriched event per fetch and player who picked a hero."""
    landing = Landing(spark, data_dir)
    fetches = deduplicate_by_key(landing.match_documents(), "fetch_id")
    return flatten.flatten_fetches(fetches, landing.heroes())


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed documents and the events, heroes and players they contain."""
    fetches = deduplicate_by_key(Landing(spark, data_dir).match_documents(), "fetch_id")
    return stats.run_summary(fetches, flatten_matches(spark, data_dir))


def format_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event as a human-readable log line."""
    events = deduplicate_by_key(Landing(spark, data_dir).player_events(), "event_id")
    return log_lines.format_log_lines(events).select("event_id", "line")


def encode_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the deduplicated events to a new log and return the stored records as text."""
    events = deduplicate_by_key(Landing(spark, data_dir).player_events(), "event_id")
    log = event_log.append_events(
        materialize(events, "events"), new_scratch_path(spark, "log"), ["event_id"]
    )
    return log.read().selectExpr(
        "event_id", "log_partition", "string(key) AS key", "string(value) AS value"
    )


def decode_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode log records into typed event columns, which are null for unparseable records."""
    events = event_log.decode_events(
        repartition_small_input(Landing(spark, data_dir).event_log())
    )
    return events.select("log_partition", "log_offset", "malformed", *EVENT_COLUMNS)


def hero_dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare played heroes with the hero dimension to find matched, missing and unused entries."""
    landing = Landing(spark, data_dir)
    return intake.hero_dimension_coverage(landing.match_documents(), landing.heroes())


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the log."""
    return intake.log_offset_gaps(Landing(spark, data_dir).event_log())


def response_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of the raw documents to detect schema drift."""
    return intake.response_field_profile(
        repartition_small_input(Landing(spark, data_dir).match_responses())
    )


def ingestion_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between match end and first fetch, by day."""
    return intake.ingestion_lag_daily(Landing(spark, data_dir).match_documents())


def request_reliability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day's match request failures and whether retries succeeded."""
    return collection.request_reliability_daily(
        Landing(spark, data_dir).match_responses()
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed matches that are still missing or incomplete."""
    landing = Landing(spark, data_dir)
    return collection.refetch_queue(
        landing.match_listings(), repartition_small_input(landing.match_responses())
    )


def log_delivery_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log partition's daily volume and its malformed, misrouted and late records."""
    return collection.log_delivery_daily(
        repartition_small_input(Landing(spark, data_dir).event_log())
    )
