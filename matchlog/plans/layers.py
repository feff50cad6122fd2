"""Run ingestion and the batch layer in sequence, from landed match documents to SQL tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from matchlog.functions.game import count_wins
from matchlog.operators.flatten import FETCH_ORDER_SCHEMA, flatten_fetches
from matchlog.operators.latest import deduplicate_by_key
from matchlog.plans.batch import build_warehouse
from matchlog.plans.stores import Stores
from matchlog.plans.warehouse import DEFAULT_DATABASE, register_tables
from matchlog.session import run_concurrently
from matchlog.sources.event_log import append_events_after, decode_events, open_log
from matchlog.sources.landing import repartition_small_input
from matchlog.sources.scratch import materialize
from matchlog.sources.serving import EVENTS_LAYOUT, upsert_events
from matchlog.sources.tables import BatchId, KeyedTable


def ingest_documents(documents: DataFrame, heroes: DataFrame, root: str) -> None:
    """Run the collector stage: write the events of new documents to the log and the keyed table.

    Both track a ``fetch_id`` high-water mark, so a rerun processes only what either is missing.
    """
    spark = documents.sparkSession
    stores = Stores(root)
    log = open_log(spark, stores.log, FETCH_ORDER_SCHEMA)
    serving_table = KeyedTable(spark, stores.events, EVENTS_LAYOUT)
    high_water_marks = [
        table.progress.get("fetch_id") for table in (log, serving_table)
    ]
    if None not in high_water_marks:
        documents = documents.filter(col("fetch_id") > min(high_water_marks))
    max_fetch_id = documents.agg(F.max("fetch_id")).first()[0]
    if max_fetch_id is None:
        return
    events = materialize(
        flatten_fetches(deduplicate_by_key(documents, "fetch_id"), heroes), "events"
    )
    run_concurrently(
        spark,
        lambda: append_events_after(
            events, stores.log, FETCH_ORDER_SCHEMA.names, max_fetch_id
        ),
        lambda: upsert_events(
            events,
            stores.events,
            FETCH_ORDER_SCHEMA.names,
            "ingest",
            BatchId("fetch_id", max_fetch_id),
        ),
    )


def run_both_layers(
    documents: DataFrame, heroes: DataFrame, root: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Ingest the documents, rebuild the warehouse from the log and register it in the catalog.

    Returns each hero's statistics from both layers. The batch layer counts every fetch, while
    ``served_picks`` and ``served_wins`` come from the keyed table, which counts each match once.
    """
    spark = documents.sparkSession
    stores = Stores(root)
    ingest_documents(documents, heroes, root)
    log = (
        open_log(spark, stores.log, FETCH_ORDER_SCHEMA)
        .read()
        .drop(*FETCH_ORDER_SCHEMA.names)
    )
    build_warehouse(decode_events(repartition_small_input(log)), root)
    register_tables(spark, root, database)

    batch_stats = spark.table(f"{database}.hero_stats").select(
        "hero_id", "hero_name", "total_picks", "total_wins", "win_rate"
    )
    serving_stats = (
        KeyedTable(spark, stores.events, EVENTS_LAYOUT)
        .read()
        .groupBy("hero_id")
        .agg(count("*").alias("served_picks"), count_wins().alias("served_wins"))
    )
    return batch_stats.join(serving_stats, "hero_id", "left").fillna(
        0, ["served_picks", "served_wins"]
    )
