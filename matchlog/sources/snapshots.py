"""Export and read hero snapshots, which store one run's hero statistics as a JSON array."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    current_timestamp,
    expr,
    posexplode_outer,
    regexp_extract,
    sort_array,
    to_json,
    when,
    zeroifnull,
)

from matchlog.functions.clock import format_iso, parse_iso
from matchlog.functions.strict_json import (
    field_sql,
    json_type_sql,
    cast_variant_sql,
    with_json_variant,
)
from matchlog.schemas import HERO_RUN_STATS, INT, STRING, struct
from matchlog.sources.files import Folder

# Schema of one element in a snapshot's JSON array.
_ELEMENT_SCHEMA = struct(
    HERO_RUN_STATS, timestamp=STRING, total_picks=INT, total_wins=INT
)


def hero_snapshots(run_stats: DataFrame) -> DataFrame:
    """Build one snapshot per run with ``snapshot_id``, ``saved_at`` and a JSON array ``body``.

    The array is in pick order and has one element per hero, regardless of the size of the run.
    """
    element = F.struct(
        format_iso("timestamp").alias("timestamp"), *HERO_RUN_STATS.names[1:]
    )
    sorted_elements = sort_array(
        collect_list(F.struct("place", element.alias("element")))
    )
    return run_stats.groupBy(col("run_id").alias("snapshot_id")).agg(
        coalesce(F.max("timestamp"), current_timestamp()).alias("saved_at"),
        to_json(sorted_elements["element"], {"ignoreNullFields": "false"}).alias(
            "body"
        ),
    )


def export_hero_stats(run_stats: DataFrame, run_id: int, output_dir: str) -> None:
    """Write one run's snapshot to ``hero_stats-<run_id>.json``.

    An existing file with different content is first renamed with a unique ``.outdated`` suffix.
    """
    target = Folder(run_stats.sparkSession, output_dir)
    file_name = f"hero_stats-{run_id}.json"
    snapshot = hero_snapshots(run_stats.filter(col("run_id") == run_id)).first()
    body = snapshot.body if snapshot else "[]"
    if target.read_text(file_name) != body:
        if target.has(file_name):
            target.rename(file_name, f"{file_name}.{uuid.uuid4().hex}.outdated")
        target.publish_text(file_name, body)


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one snapshot per JSON file.

    ``snapshot_id`` is the file name's numeric suffix, defaulting to 0, and ``saved_at`` is the
    file's modification time.
    """
    snapshot_id = regexp_extract("_metadata.file_name", r"(\d+)\.json$", 1).try_cast(
        "long"
    )
    return spark.read.text(path, wholetext=True, pathGlobFilter="*.json").select(
        zeroifnull(snapshot_id).alias("snapshot_id"),
        col("_metadata.file_modification_time").alias("saved_at"),
        col("value").alias("body"),
    )


def _type_check_sql(name: str) -> str:
    """Return a SQL predicate that checks a field is missing, null or valid for its column type."""
    raw_field = field_sql("element", name)
    type_check = f"{name} IS NOT NULL"
    if _ELEMENT_SCHEMA[name].dataType == STRING:
        type_check += f" AND {json_type_sql(raw_field)} = 'string'"
    return f"({type_check} OR {raw_field} IS NULL OR is_variant_null({raw_field}))"


def explode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per array element, with its ``position``, typed fields and ``verdict``.

    An element is ``accepted`` if it is an object that has a ``hero_id`` field, even a null one,
    and whose fields are all valid for their column types; otherwise it is ``rejected``. A body
    that is not a valid JSON array produces a single row with the verdict ``unreadable``.
    """
    parsed = with_json_variant(snapshots, "parsed", col("body"))
    arrays = parsed.withColumn("array", col("parsed").try_cast("array<variant>"))
    elements = arrays.select(
        "snapshot_id",
        "saved_at",
        col("array").isNull().alias("unreadable"),
        posexplode_outer("array").alias("position", "element"),
    ).filter("unreadable OR position IS NOT NULL")
    fields = expr(
        f"inline(transform(array(element), item -> {cast_variant_sql('item', _ELEMENT_SCHEMA)}))"
    )
    typed = elements.select("*", fields).withColumn(
        "timestamp", parse_iso(col("timestamp"))
    )
    checks = [
        f"{field_sql('element', 'hero_id')} IS NOT NULL",
        *map(_type_check_sql, _ELEMENT_SCHEMA.names),
    ]
    verdict = (
        when(col("unreadable"), "unreadable")
        .when(expr(" AND ".join(checks)), "accepted")
        .otherwise("rejected")
    )
    return typed.withColumn("verdict", verdict).drop("unreadable", "element")
