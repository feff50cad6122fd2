"""Queries that replay landed tables through a streaming job and return its stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchlog.operators.stats import PLAYER_KEY, KDA_COMPONENTS
from matchlog.schemas import EVENT_KEY
from matchlog.sources.landing import Landing, repartition_small_input
from matchlog.sources.scratch import new_scratch_path
from matchlog.streaming import dashboards, ingest, monitors, players
from matchlog.streaming.job import StreamJob
from matchlog.streaming.replay import ReplaySource, replay

# Collectors write events up to nine days after fetching them.
COLLECTOR_LATENESS = "10 days"


def _replay(
    job_class: type[StreamJob], *sources: ReplaySource, **job_options: object
) -> DataFrame:
    spark = sources[0].rows.sparkSession
    return replay(
        partial(job_class, spark, new_scratch_path(spark, "stores"), **job_options),
        *sources
    )


def _events(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(Landing(spark, data_dir).player_events(), "event_id")


def _event_log_feed(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(
        repartition_small_input(Landing(spark, data_dir).event_log()), "appended_at"
    )


def _documents(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(Landing(spark, data_dir).match_documents(), "fetch_id")


def stream_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten a stream of match documents into the event history."""
    heroes = Landing(spark, data_dir).heroes()
    return _replay(
        ingest.FlattenDocumentsJob, _documents(spark, data_dir), heroes=heroes
    )


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and summarize the archive, log and keyed table contents per match."""
    heroes = Landing(spark, data_dir).heroes()
    return _replay(ingest.DocumentIngestJob, _documents(spark, data_dir), heroes=heroes)


def stream_upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event log stream into the keyed event table and return its rows."""
    table = _replay(ingest.EventUpsertJob, _event_log_feed(spark, data_dir))
    output_columns = [
        *EVENT_KEY,
        *PLAYER_KEY,
        "hero_id",
        "result",
        "duration",
        *KDA_COMPONENTS,
    ]
    return table.select("doc_id", "log_partition", "log_offset", *output_columns)


def stream_hero_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative hero statistics from the event log stream."""
    return _replay(dashboards.HeroStatsJob, _event_log_feed(spark, data_dir))


def stream_dashboard_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hero picks and team results per 15-minute window, including all late events."""
    return _replay(dashboards.DashboardWindowsJob, _events(spark, data_dir))


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hero picks and team results per 15-minute window, handling late events separately."""
    return _replay(
        dashboards.LiveDashboardJob,
        _events(spark, data_dir),
        lateness=COLLECTOR_LATENESS,
    )


def stream_match_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fetches are complete in the event log and which remain incomplete."""
    return _replay(monitors.MatchAssemblyJob, _event_log_feed(spark, data_dir))


def stream_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each account's last ten games and current name."""
    return _replay(players.PlayerFormJob, _events(spark, data_dir))


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's events into activity sessions."""
    return _replay(players.ActivitySessionsJob, _events(spark, data_dir))


def stream_fetch_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed match received a response within five minutes."""
    landing = Landing(spark, data_dir)
    listings = ReplaySource(landing.match_listings(), "listed_at")
    responses = ReplaySource(landing.match_responses(), "fetched_at")
    return _replay(monitors.FetchDeadlinesJob, listings, responses)
