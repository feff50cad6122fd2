"""Command-line interface with one subcommand per job and one for the predefined queries."""

import argparse
import logging
from argparse import Namespace
from collections import defaultdict
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from matchlog.operators.dashboard import dashboard
from matchlog.operators.listings import BATCH_SIZE
from matchlog.plans import (
    batch,
    collector,
    incremental,
    layers,
    maintenance,
    retention,
    warehouse,
)
from matchlog.plans.daily import DailyEvents
from matchlog.plans.stores import Stores
from matchlog.queries import all_queries
from matchlog.schemas import MATCH_DOCUMENTS
from matchlog.session import build_session
from matchlog.sources.documents import read_raw_matches
from matchlog.sources.event_log import KAFKA_SCHEME, KafkaTopic, read_event_log
from matchlog.sources.landing import Landing
from matchlog.sources.outputs import Sink
from matchlog.sources.serving import publish_stats, count_table_rows
from matchlog.sources.snapshots import read_snapshot_files
from matchlog.sources.tables import KeyedTable
from matchlog.streaming import dashboards, ingest, monitors, players
from matchlog.streaming.job import read_file_stream

STREAM_JOBS = {
    job.name: job
    for job in (
        ingest.FlattenDocumentsJob,
        ingest.DocumentIngestJob,
        ingest.EventUpsertJob,
        dashboards.HeroStatsJob,
        dashboards.DashboardWindowsJob,
        dashboards.LiveDashboardJob,
        monitors.MatchAssemblyJob,
        monitors.FetchDeadlinesJob,
        players.PlayerFormJob,
        players.ActivitySessionsJob,
    )
}


def _run_collect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new listings and responses into the archive, event log and serving tables."""
    landing = Landing(spark, args.data)
    listings = landing.match_listings()
    responses = landing.match_responses()
    send_to_topic = args.topic.send if args.topic else None
    return collector.run_ingest(
        listings, responses, landing.heroes(), args.root, args.batch_size, send_to_topic
    )


def _run_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the warehouse from the full event log."""
    return batch.run_batch(_read_log(spark, args), args.root, args.dedupe)


def _run_layers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest landed documents, then rebuild and register the warehouse."""
    landing = Landing(spark, args.data)
    documents = landing.match_documents()
    return layers.run_both_layers(documents, landing.heroes(), args.root, args.database)


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register the warehouse tables and run a SQL statement, or the standard reports by default."""
    warehouse.register_tables(spark, args.root, args.database)
    if args.statement:
        return spark.sql(args.statement)
    return warehouse.standard_reports(spark, args.database)


def _run_publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the warehouse's hero or player statistics, one row per ID, in any format."""
    stats = spark.read.parquet(f"{Stores(args.root).warehouse}/{args.target}")
    published, _ = publish_stats(
        stats, Sink(args.to, args.format, dict(args.option), args.key_option)
    )
    return published


def _run_retention(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the folders left behind by superseded versions and failed writes."""
    folders = retention.list_superseded_folders(spark, args.root)
    return spark.createDataFrame([(folder,) for folder in folders], "folder STRING")


def _run_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the dashboard's panels from the keyed event table."""
    term_filters = defaultdict(list)
    for column, value in args.term:
        term_filters[column].append(value)
    return dashboard(_events(spark, args).read(), args.start, args.end, **term_filters)


def _counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows in each serving table."""
    return count_table_rows(spark, Stores(args.root).serving)


def _run_restore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore the keyed hero table from JSON snapshot files."""
    snapshots = read_snapshot_files(
        spark, args.snapshots or Stores(args.root).snapshots
    )
    table, _ = maintenance.restore_hero_stats(snapshots, args.root)
    return table.read()


def _run_purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete players who picked no hero from the serving tables."""
    tables = {
        name: KeyedTable(spark, path)
        for name, path in Stores(args.root).serving.items()
    }
    return maintenance.purge_unpicked(tables)


def _run_relabel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Correct outdated hero names in the keyed event table."""
    heroes = Landing(spark, args.data).heroes()
    changed = maintenance.relabel_hero_names(_events(spark, args), heroes)
    return changed.groupBy("hero_id", "old_name", "new_name").count()


def _run_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge landed or raw documents into the keyed event table without overwriting newer events."""
    landing = Landing(spark, args.data)
    documents = (
        read_raw_matches(spark, args.raw) if args.raw else landing.match_documents()
    )
    actions = maintenance.backfill_events(
        _events(spark, args), documents, landing.heroes()
    )
    return actions.groupBy("action").count()


def _run_conform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the event log and load accepted events into the keyed event table."""
    validation_results, _ = maintenance.load_conformed(
        _read_log(spark, args), args.root
    )
    return validation_results.groupBy("verdict", "bad_fields").count()


def _run_daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge landed player events into the date-partitioned table."""
    daily = DailyEvents(spark, args.root)
    daily.apply(Landing(spark, args.data).player_events())
    return daily.summary()


def _run_compact_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a compacted copy of the event log, dropping retries and superseded versions."""
    compacted = maintenance.compact_event_log(_read_log(spark, args), args.root)
    return compacted.selectExpr(
        "count(*) AS kept", "sum(retries + older_versions) AS dropped"
    )


def _run_player_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the stored player totals from unprocessed event log records."""
    return incremental.update_player_totals(_read_log(spark, args), args.root)


def _run_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job, resuming from its checkpoint."""
    job_class, job_kwargs = STREAM_JOBS[args.job], {}
    if MATCH_DOCUMENTS in job_class.inputs:
        if not args.heroes:
            raise ValueError(f"the {args.job} job needs --heroes")
        job_kwargs["heroes"] = Landing(spark, args.heroes).heroes()
    if args.lateness:
        if job_class is not dashboards.LiveDashboardJob:
            raise ValueError(f"the {args.job} job has no --lateness")
        job_kwargs["lateness"] = args.lateness
    streams = [
        (
            KafkaTopic.from_address(source).read(spark, streaming=True)
            if source.startswith(KAFKA_SCHEME)
            else read_file_stream(spark, source, schema)
        )
        for source, schema in zip(args.input, job_class.inputs, strict=True)
    ]
    job = job_class(spark, args.root, **job_kwargs)
    job.start(
        *streams, interval=args.interval, clear_every=args.clear_every
    ).awaitTermination()
    return job.read()


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on the landed tables."""
    return all_queries()[args.name](spark, args.data)


def _read_log(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_event_log(spark, args.log or Stores(args.root).log)


def _events(spark: SparkSession, args: Namespace) -> KeyedTable:
    return KeyedTable(spark, Stores(args.root).events)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_ARGUMENTS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "job": {"choices": sorted(STREAM_JOBS)},
    "target": {"choices": ["hero_stats", "player_performance"]},
    "--data": {"required": True, "help": "folder of landed tables"},
    "--root": {
        "required": True,
        "help": "folder under which the jobs keep their stores",
    },
    "--log": {
        "help": "log folder or kafka://SERVERS/TOPIC; by default the log under --root"
    },
    "--batch-size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "matches requested per run",
    },
    "--topic": {
        "type": KafkaTopic.from_address,
        "help": "also send events to kafka://...",
    },
    "--dedupe": {
        "action": "store_true",
        "help": "count only the last version of each event",
    },
    "--database": {
        "default": warehouse.DEFAULT_DATABASE,
        "help": "database to register in",
    },
    "--statement": {"help": "Spark SQL to run instead of the standard reports"},
    "--start": {"type": _instant, "help": "first instant included, ISO-8601"},
    "--end": {"type": _instant, "help": "first instant left out, ISO-8601"},
    "--term": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "COLUMN=VALUE",
    },
    "--raw": {
        "help": "folder with one JSON file per match, read instead of landed documents"
    },
    "--snapshots": {
        "help": "folder of snapshot files; by default the one under --root"
    },
    "--input": {
        "nargs": "+",
        "required": True,
        "help": "folders or kafka:// addresses to read",
    },
    "--heroes": {
        "help": "folder with the landed hero lists, for jobs that read documents"
    },
    "--interval": {
        "help": "keep running, with micro-batches this far apart: '30 seconds'"
    },
    "--lateness": {
        "help": "how far behind the live dashboard defers an event: '1 hour'"
    },
    "--clear-every": {
        "type": int,
        "help": "micro-batches after which replaced versions go",
    },
    "--to": {
        "help": "folder to replace; a connector's destination is named by its options"
    },
    "--format": {
        "default": "parquet",
        "help": "any format or connector that Spark can write",
    },
    "--option": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "--key-option": {
        "default": "key",
        "help": "the connector's option for the key column",
    },
    "--save": {
        "help": "new Parquet folder for the result; by default its first rows are shown"
    },
}

_COMMANDS = {
    "collect": (_run_collect, "--data", "--root", "--batch-size", "--topic"),
    "batch": (_run_batch, "--root", "--log", "--dedupe"),
    "layers": (_run_layers, "--data", "--root", "--database"),
    "sql": (_run_sql, "--root", "--database", "--statement"),
    "publish": (
        _run_publish,
        "target",
        "--root",
        "--to",
        "--format",
        "--option",
        "--key-option",
    ),
    "retention": (_run_retention, "--root"),
    "dashboard": (_run_dashboard, "--root", "--start", "--end", "--term"),
    "counts": (_counts, "--root"),
    "restore": (_run_restore, "--root", "--snapshots"),
    "purge": (_run_purge, "--root"),
    "relabel": (_run_relabel, "--data", "--root"),
    "backfill": (_run_backfill, "--data", "--root", "--raw"),
    "conform": (_run_conform, "--root", "--log"),
    "daily": (_run_daily, "--data", "--root"),
    "compact-log": (_run_compact_log, "--root", "--log"),
    "player-totals": (_run_player_totals, "--root", "--log"),
    "stream": (
        _run_stream,
        "job",
        "--input",
        "--root",
        "--heroes",
        "--interval",
        "--lateness",
        "--clear-every",
    ),
    "query": (_run_query, "name", "--data"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse CLI arguments. ``command`` is the handler, called as ``command(spark, args)``."""
    parser = argparse.ArgumentParser(
        prog="matchlog", description="Match-log analytics on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, *arguments) in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subcommand.set_defaults(command=command)
        for argument in (*arguments, "--save"):
            subcommand.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits non-zero on failure."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("matchlog").setLevel(logging.INFO)
    result = args.command(SparkSession.getActiveSession() or build_session(), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(50, truncate=False)
