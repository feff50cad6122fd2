"""Strict JSON parsing in which an invalid field does not affect other fields or fail the job.

Parsing takes up to two passes. ``from_json`` is the fast path and handles every record that matches
the schema. The few records it rejects are reparsed as variants and cast field by field, because
``from_json`` cannot distinguish a type mismatch from malformed JSON and can misparse the remaining
input after an error inside an array.

Both parsers ignore trailing content after the first value. To detect it, the input is wrapped in an
envelope: an array holding the input followed by a sentinel. The input is valid only if the sentinel
is parsed as the second element. The array and sentinel use a random key so input cannot spoof them.
"""

import secrets
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructType,
    VariantType,
)

from matchlog.functions.costly import with_pushdown_barrier
from matchlog.schemas import BOOLEAN, STRING, struct

_SENTINEL_KEY = f"s{secrets.token_hex(8)}"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "objection",
}


def _wrap_in_envelope(text: Column) -> Column:
    return concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )


def _envelope_schema(element_type: DataType) -> StructType:
    return struct(**{_SENTINEL_KEY: ArrayType(element_type)}, objection=STRING)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _unwrap_envelope(
    envelope: Column, is_sentinel: Callable[[Column], Column]
) -> Column:
    items = envelope[_SENTINEL_KEY]
    is_valid = (
        envelope["objection"].isNull() & (size(items) == 2) & is_sentinel(get(items, 1))
    )
    return when(is_valid, items[0])


def parse_strict_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as one JSON object; null if it is malformed or does not match ``schema``."""
    parsed = from_json(
        _wrap_in_envelope(text),
        _envelope_schema(struct(schema, **{_SENTINEL_KEY: BOOLEAN})),
        _JSON_OPTIONS,
    )
    item = _bind_once(
        parsed,
        lambda envelope: _unwrap_envelope(envelope, lambda last: last[_SENTINEL_KEY]),
    )
    return _bind_once(item, lambda fields: fields.dropFields(_SENTINEL_KEY))


def with_json_variant(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add the variant column ``name``, which is null unless ``text`` is exactly one JSON value.

    As a side effect, configures the session to keep the last value of a duplicate key instead of
    rejecting the input. Spark reads that setting when the column is added, so it must be set first.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = try_parse_json(_wrap_in_envelope(text)).try_cast(
        _envelope_schema(VariantType())
    )
    is_sentinel = partial(
        try_variant_get, path=f"$.{_SENTINEL_KEY}", targetType="boolean"
    )
    return df.withColumn(
        name,
        _bind_once(parsed, lambda envelope: _unwrap_envelope(envelope, is_sentinel)),
    )


def field_sql(value: str, name: str) -> str:
    """Return SQL that extracts a variant field: SQL null if missing, variant null if JSON null."""
    return f"try_variant_get({value}, '$.{name}', 'variant')"


def json_type_sql(value: str) -> str:
    """Return SQL for a variant's JSON type: null, boolean, number, string, array or object."""
    return f"""try_element_at(
        map('BIG', 'number', 'STR', 'string', 'VOI', 'null', 'BOO', 'boolean',
            'DEC', 'number', 'DOU', 'number', 'ARR', 'array', 'OBJ', 'object'),
        substr(schema_of_variant({value}), 1, 3))"""


def cast_variant_sql(value: str, data_type: DataType) -> str:
    """Return SQL that casts a variant to ``data_type``, with null for each JSON type mismatch.

    Integer types accept only in-range JSON integers. Strings accept any value, as its JSON text.
    """
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"'{field.name}', {cast_variant_sql(field_sql(value, field.name), field.dataType)}"
            for field in data_type
        )
        return f"if({json_type_sql(value)} = 'object', named_struct({fields}), NULL)"
    if isinstance(data_type, ArrayType):
        element = cast_variant_sql("element", data_type.elementType)
        return f"transform(try_cast({value} AS ARRAY<VARIANT>), element -> {element})"
    converted = f"try_cast({value} AS {data_type.simpleString()})"
    if isinstance(data_type, StringType):
        return converted
    if isinstance(data_type, DoubleType):
        return f"if({json_type_sql(value)} = 'number', {converted}, NULL)"
    expected_type = "BOOLEAN" if isinstance(data_type, BooleanType) else "BIGINT"
    return f"if(schema_of_variant({value}) = '{expected_type}', {converted}, NULL)"


def _contains_string_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_string_type(field.dataType) for field in data_type)
    return (
        _contains_string_type(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else data_type == STRING
    )


def _restore_raw_strings(
    value: Column, raw_json: Column, data_type: DataType
) -> Column:
    """Restore string fields from the raw JSON, since variants reformat numbers and sort keys."""
    if isinstance(data_type, ArrayType):
        raw_elements = from_json(raw_json, ArrayType(STRING))
        return zip_with(
            value,
            raw_elements,
            lambda a, b: _restore_raw_strings(a, b, data_type.elementType),
        )
    if not isinstance(data_type, StructType):
        return raw_json
    string_fields = {
        field.name: field.dataType
        for field in data_type
        if _contains_string_type(field.dataType)
    }

    def restore_fields(pair: Column) -> Column:
        result = pair["value"]
        for name, field_type in string_fields.items():
            field = _restore_raw_strings(
                pair["value"][name], pair["written"][name], field_type
            )
            result = result.withField(name, field)
        return result

    raw_fields = from_json(raw_json, struct(**dict.fromkeys(string_fields, STRING)))
    parsed_and_raw = F.struct(value.alias("value"), raw_fields.alias("written"))
    return _bind_once(parsed_and_raw, restore_fields) if string_fields else value


def with_json_struct(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Add the struct column ``name``, which is null unless ``text`` is exactly one JSON object.

    Missing, null and mistyped fields become null without affecting the other fields.
    """
    # Inside a lambda, the rarely needed fallback is interpreted and adds no codegen overhead.
    fallback = expr(
        f"transform(array(_misfit), item -> {cast_variant_sql('item', schema)})[0]"
    )
    first_pass = df.withColumn("_fit", parse_strict_object(text, schema))
    second_pass = with_json_variant(
        first_pass, "_misfit", when(col("_fit").isNull(), text)
    )
    parsed = with_pushdown_barrier(
        coalesce("_fit", _restore_raw_strings(fallback, text, schema))
    )
    return second_pass.withColumn(name, parsed).drop("_fit", "_misfit")
