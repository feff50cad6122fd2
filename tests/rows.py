"""Helpers for building small test inputs and collecting results. All data is synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlog import schemas

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from Monday 2025-03-03 00:00 UTC."""
    return START + timedelta(**offset)


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows``, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def history(spark: SparkSession, *events: dict) -> DataFrame:
    """Build player events with sequential IDs, each defaulting to its own ``match_id``."""
    rows = [
        {"event_id": event_id, "run_id": 1, "match_id": event_id, "player_slot": 0}
        | event
        for event_id, event in enumerate(events, start=1)
    ]
    return make_df(spark, schemas.PLAYER_EVENTS, rows)


def make_log_record(
    offset: int, value: dict | str | bytes | None, **columns: object
) -> dict:
    payload = json.dumps(value) if isinstance(value, dict) else value
    record = {
        "log_partition": 0,
        "log_offset": offset,
        "appended_at": at(seconds=offset),
    }
    return (
        record
        | {"value": payload.encode() if isinstance(payload, str) else payload}
        | columns
    )


def log(spark: SparkSession, *payloads: dict | str | bytes | None) -> DataFrame:
    return make_df(
        spark,
        schemas.EVENT_LOG,
        [make_log_record(*entry) for entry in enumerate(payloads)],
    )


def heroes(spark: SparkSession) -> DataFrame:
    schema = schemas.subset(schemas.EVENT, "hero_id", "hero_name")
    rows = [{"hero_id": 1, "hero_name": "Alpha"}, {"hero_id": 2, "hero_name": "Beta"}]
    return make_df(spark, schema, rows)


def records(rows: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    collected = [tuple(row.values()) for row in records(rows.select(*columns or "*"))]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
