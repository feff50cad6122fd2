"""Ingestion quality checks: dimension coverage, offset gaps, schema drift and freshness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    split,
    zeroifnull,
)

from matchlog.functions.clock import utc_date
from matchlog.functions.game import has_hero, hero_display_name
from matchlog.functions.strict_json import json_type_sql, with_json_variant
from matchlog.operators.latest import deduplicate_by_key, filter_not_null, top_per_key
from matchlog.operators.quantiles import cumulative_counts, nearest_rank
from matchlog.sources.documents import is_successful_response

FRESHNESS_TARGET_SECONDS = 15 * 60

_JSON_OBJECT_TYPE = "MAP<STRING, VARIANT>"


def hero_dimension_coverage(documents: DataFrame, heroes: DataFrame) -> DataFrame:
    """Report each listed or played hero's pick count and whether it is in the dimension table."""
    fetches = documents.select(
        "fetch_id", "fetched_at", col("players.hero_id").alias("picked")
    )
    picks = (
        deduplicate_by_key(fetches, "fetch_id")
        .withColumn("hero_id", explode("picked"))
        .filter(has_hero())
        .select("hero_id", "fetched_at")
    )
    pick_counts = picks.groupBy("hero_id").agg(
        count("*").alias("picks"), F.min("fetched_at").alias("first_fetched_at")
    )
    return pick_counts.join(
        heroes.withColumn("known", lit(True)), "hero_id", "full"
    ).select(
        "hero_id",
        col("known").isNotNull().alias("known"),
        hero_display_name().alias("hero_name"),
        zeroifnull("picks").alias("picks"),
        "first_fetched_at",
    )


def log_offset_gaps(log: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Find missing offset ranges between consecutive records in each log partition.

    Log partitions are few and very large, so gaps are detected within blocks of offsets, then
    between blocks using their first and last records.
    """

    def find_gaps(offset_ranges: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("first_offset")
        candidate_gaps = offset_ranges.select(
            "log_partition",
            (F.lag("last_offset").over(window) + 1).alias("first_missing"),
            (col("first_offset") - 1).alias("last_missing"),
            F.lag("last_at").over(window).alias("before_at"),
            col("first_at").alias("after_at"),
        )
        return candidate_gaps.filter("first_missing <= last_missing")

    records = log.selectExpr(
        "log_partition",
        f"log_offset div {block_size} AS block",
        "log_offset AS first_offset",
        "log_offset AS last_offset",
        "appended_at AS first_at",
        "appended_at AS last_at",
    )
    blocks = records.groupBy("log_partition", "block").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        min_by("first_at", "first_offset").alias("first_at"),
        max_by("last_at", "last_offset").alias("last_at"),
    )
    gaps = find_gaps(records, "log_partition", "block").unionByName(
        find_gaps(blocks, "log_partition")
    )
    return gaps.selectExpr(
        "log_partition",
        "first_missing",
        "last_missing",
        "last_missing - first_missing + 1 AS missing",
        "before_at",
        "after_at",
    )


def _field_types_sql(scope: str, map_sql: str) -> str:
    """Build SQL for an array of ``scope:type:name`` strings, one per field of a JSON object."""
    field_type_sql = (
        f"concat('{scope}:', {json_type_sql('entry.value')}, ':', entry.key)"
    )
    return f"coalesce(transform(map_entries({map_sql}), entry -> {field_type_sql}), array())"


def _field_types(document_col: str) -> Column:
    players_sql = (
        f"coalesce(try_cast({document_col}['players'] AS ARRAY<VARIANT>), array())"
    )
    player_types_sql = _field_types_sql(
        "player", f"try_cast(player AS {_JSON_OBJECT_TYPE})"
    )
    all_player_types_sql = (
        f"flatten(transform({players_sql}, player -> {player_types_sql}))"
    )
    return expr(
        f"concat({_field_types_sql('match', document_col)}, {all_player_types_sql})"
    )


def response_field_profile(responses: DataFrame) -> DataFrame:
    """Profile raw match and player fields by JSON type, with first and last seen timestamps.

    New fields and changed types indicate schema drift. ``occurrences`` counts objects and
    ``documents`` counts responses; both are derived within each response's row, so only the
    totals are shuffled.
    """
    parsed = with_json_variant(
        responses.filter(is_successful_response()), "parsed", col("body")
    )
    documents = parsed.withColumn("document", col("parsed").try_cast(_JSON_OBJECT_TYPE))
    field_types = documents.select(
        "fetched_at", _field_types("document").alias("kinds")
    )
    stacked_types = field_types.selectExpr(
        "fetched_at",
        "stack(2, false, kinds, true, array_distinct(kinds)) AS (once, kinds)",
    )
    return (
        stacked_types.withColumn("kind", explode("kinds"))
        .groupBy("kind")
        .agg(
            count_if(~col("once")).alias("occurrences"),
            count_if("once").alias("documents"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("kind", split("kind", ":", 3))
        .selectExpr(
            "kind[0] AS scope",
            "kind[2] AS field",
            "kind[1] AS json_type",
            "* EXCEPT (kind)",
        )
    )


def ingestion_lag_daily(
    documents: DataFrame, target_lag: int = FRESHNESS_TARGET_SECONDS
) -> DataFrame:
    """Summarize daily ingestion lag (seconds from match end to first fetch) and late matches.

    The lag of a match without a valid start time or duration is unknown.
    """
    fetches = filter_not_null(documents, "match_id")
    first_fetches = top_per_key(fetches, ["match_id"], ["fetched_at", "fetch_id"], 1)
    lag = "if(start_time > 0, try_subtract(unix_seconds(fetched_at) - duration, start_time), NULL)"
    lags = first_fetches.select(
        utc_date("fetched_at").alias("fetch_date"), expr(lag).alias("lag")
    )
    return (
        cumulative_counts(lags, ["fetch_date"], "lag")
        .groupBy("fetch_date")
        .agg(
            F.sum("copies").alias("matches"),
            expr("sum(if(lag IS NULL, copies, 0))").alias("unknown_lag"),
            expr(f"sum(if(lag > {target_lag}, copies, 0))").alias("late_matches"),
            nearest_rank("lag", 50).alias("p50_lag"),
            nearest_rank("lag", 95).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )
