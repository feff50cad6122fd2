"""Validate and cast incoming messages against the serving table's schema.

Decoding sets a field of the wrong type to null. Conforming is both more lenient and stricter: it
coerces unambiguous values, such as a quoted number, and rejects the whole event if any field
cannot be coerced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    coalesce,
    col,
    expr,
    inline,
    lit,
    nullif,
    sort_array,
    when,
)
from pyspark.sql.types import DataType, StructType

from matchlog.functions.clock import parse_iso
from matchlog.functions.costly import with_pushdown_barrier
from matchlog.functions.strict_json import (
    field_sql,
    parse_strict_object,
    json_type_sql,
    with_json_variant,
)
from matchlog.schemas import DOUBLE, BOOLEAN, STRING
from matchlog.sources.event_log import WIRE_EVENT, message_text

ACCEPTED = "accepted"
REJECTED = "rejected"
MALFORMED = "malformed"

_QUOTED_NUMBER_PATTERN = r"r'\A-?[0-9]+(\.[0-9]+)?\z'"


def _variant_cast_sql(value: str, data_type: DataType) -> str:
    """Build SQL that casts a variant to ``data_type``, or to null if it cannot be coerced."""
    json_type = json_type_sql(value)
    text = f"try_cast({value} AS STRING)"
    if data_type == STRING:
        return f"if({json_type} IN ('array', 'object'), NULL, {text})"
    if data_type == BOOLEAN:
        return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
    digits = text if data_type == DOUBLE else f"substring_index({text}, '.', 1)"
    return f"""CASE
        WHEN {json_type} = 'number' THEN try_cast({value} AS {data_type.simpleString()})
        WHEN {text} RLIKE {_QUOTED_NUMBER_PATTERN} THEN try_cast({digits} AS {data_type.simpleString()}) END"""


def _convert_fields(variant_col: str) -> Column:
    """Return a struct of the cast ``event`` and its ``failed`` fields, or null for a non-object."""
    values, failures = [], []
    for field in WIRE_EVENT:
        raw_value = field_sql("item", field.name)
        values.append(f"'{field.name}', {_variant_cast_sql(raw_value, field.dataType)}")
        cast_failed = f"event.{field.name} IS NULL AND try_cast({raw_value} AS STRING) IS NOT NULL"
        failures.append(f"if({cast_failed}, '{field.name}', NULL)")
    result = f"""transform(
        array(named_struct({", ".join(values)})),
        event -> named_struct('event', event, 'failed', array({", ".join(failures)})))[0]"""
    is_object = f"{json_type_sql('item')} = 'object'"
    return expr(
        f"transform(array({variant_col}), item -> if({is_object}, {result}, NULL))[0]"
    )


def conform_events(log: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every log record, and typed event columns to the accepted ones.

    Integer fields accept numbers and quoted numbers, truncating any fraction; the winner accepts
    booleans, quoted or not; string fields accept any scalar; the timestamp accepts ISO-8601
    strings. ``bad_fields`` lists the fields that caused a rejection. A value that is not a JSON
    object is ``malformed``.
    """
    # The fast parser returns nested values as strings, so those also need the variant fallback.
    strings = ", ".join(
        f"_fit.{field.name}" for field in WIRE_EVENT if field.dataType == STRING
    )
    looks_nested = (
        f"exists(array({strings}), text -> substr(text, 1, 1) IN ('[', '{{'))"
    )
    is_fast_path = expr(f"_fit IS NOT NULL AND {looks_nested} IS NOT TRUE")
    parsed = log.withColumn("_fit", parse_strict_object(message_text(), WIRE_EVENT))
    with_fallback = with_json_variant(
        parsed, "_misfit", when(~is_fast_path, message_text())
    )
    fast_result = expr(
        "named_struct('event', _fit, 'failed', cast(array() AS ARRAY<STRING>))"
    )
    result = coalesce(_convert_fields("_misfit"), fast_result)
    validated = with_fallback.withColumn("_checked", with_pushdown_barrier(result))

    event = col("_checked.event")
    parsed_ts = col("_instant")
    invalid_ts = when(event["timestamp"].isNotNull() & parsed_ts.isNull(), "timestamp")
    failed_fields = array_join(
        sort_array(array_append("_checked.failed", invalid_ts)), ","
    )
    verdict = (
        when(event.isNull(), MALFORMED)
        .when(col("bad_fields").isNotNull(), REJECTED)
        .otherwise(ACCEPTED)
    )
    accepted = when(col("bad_fields").isNull(), event.withField("timestamp", parsed_ts))
    meta_cols = [name for name in log.columns if name not in ("key", "value")]
    return (
        validated.withColumn("_instant", parse_iso(event["timestamp"]))
        .withColumn("bad_fields", nullif(failed_fields, lit("")))
        .select(
            *meta_cols, verdict.alias("verdict"), "bad_fields", inline(array(accepted))
        )
    )


def conform_to_schema(
    df: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame | None]:
    """Cast ``df`` to a table's schema and return the valid and invalid rows.

    The second result is None if the types already match, since no cast can fail.
    """
    source_schema = df.schema
    casts = {
        field.name: col(field.name).try_cast(field.dataType)
        for field in schema
        if source_schema[field.name].dataType != field.dataType
    }
    if not casts:
        return df, None
    failures = array(
        *[col(name).isNotNull() & cast.isNull() for name, cast in casts.items()]
    )
    is_invalid = array_contains(failures, True)
    return df.filter(~is_invalid).withColumns(casts), df.filter(is_invalid)
