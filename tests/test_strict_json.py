"""Fuzz the two-pass JSON reader against Python's parser using deliberately corrupted text."""

import json
import random

from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructType

from matchlog.functions.strict_json import with_json_struct
from matchlog.schemas import DOUBLE, BOOLEAN, INT, LONG, STRING, struct
from tests.rows import make_df, records

SCHEMA = struct(
    a=LONG,
    b=BOOLEAN,
    c=DOUBLE,
    d=ArrayType(struct(a=INT, b=INT, t=STRING)),
    e=INT,
    t=STRING,
)
VALID_JSON = (
    '{"a": 5000000000, "x": {"y": ["q\\u00e9\\"", -1.5e3]}, "b": true, "c": 2.25,'
    ' "d": [{"a": 1, "b": 214748364}, null, {"a": 3, "z": [], "t": 7.0}], "e": 10,'
    ' "t": {"n": "name", "m": 1.0}}'
)
FRAGMENTS = [
    *"{}[]\",:\\-+.e0179 \t\x00abd'/",
    "",
    "null",
    "true",
    '"a":',
    '"7"',
    "[{}]",
    "NaN",
]
FRAGMENTS += ['},null],"closed":true}', '},{}],"x":[{', "}]}", "},{"]


def corrupted_json(rng):
    text = VALID_JSON
    for _ in range(rng.randint(1, 3)):
        start = rng.randrange(len(text) + 1)
        text = (
            text[:start]
            + rng.choice(FRAGMENTS)
            + text[start + rng.choice([0, 1, 2, 4, 9]) :]
        )
    return text


def refuse(constant):
    raise ValueError(f"{constant} is not JSON")


class JsonTextMatcher:
    """Match JSON text that parses to the given value with the same key order and numeric types."""

    def __init__(self, value):
        self.value = value

    def __eq__(self, text):
        return isinstance(text, str) and repr(json.loads(text)) == repr(self.value)


def conform_to_type(value, data_type):
    if isinstance(data_type, StructType):
        is_object = isinstance(value, dict)
        return (
            {f.name: conform_to_type(value.get(f.name), f.dataType) for f in data_type}
            if is_object
            else None
        )
    if isinstance(data_type, ArrayType):
        is_array = isinstance(value, list)
        return (
            [conform_to_type(item, data_type.elementType) for item in value]
            if is_array
            else None
        )
    if data_type == STRING:
        return (
            value if value is None or isinstance(value, str) else JsonTextMatcher(value)
        )
    if data_type == BOOLEAN:
        return value if type(value) is bool else None
    if data_type == DOUBLE:
        return float(value) if type(value) in (int, float) else None
    limit = 2 ** (31 if data_type == INT else 63)
    return value if type(value) is int and -limit <= value < limit else None


def expected(text):
    try:
        return conform_to_type(json.loads(text, parse_constant=refuse), SCHEMA)
    except ValueError:
        return None


def test_matches_strict_parser_on_corrupted_documents(spark):
    rng = random.Random(1)
    rows = [{"text": corrupted_json(rng)} for _ in range(30_000)]
    df = make_df(spark.newSession(), struct(text=STRING), rows)
    parsed = records(with_json_struct(df.repartition(8), "read", col("text"), SCHEMA))
    assert sum(row["read"] is not None for row in parsed) > 1000
    assert [row for row in parsed if row["read"] != expected(row["text"])] == []
