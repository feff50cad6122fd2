"""Tests for decoding, conforming, encoding and appending events. Malformed inputs are synthetic."""

import json
import math
from functools import partialmethod

import pytest
from pyspark.sql.functions import lit

from matchlog import schemas
from matchlog.operators.conform import conform_events, conform_to_schema
from matchlog.queries.ingestion import encode_event_log
from matchlog.sources.event_log import (
    KafkaTopic,
    append_events,
    append_events_after,
    decode_events,
    read_event_log,
)
from matchlog.sources.landing import Landing
from matchlog.sources.tables import BatchId, Table
from tests.rows import at, make_df, history, log, records, values

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"{}"',
    "[]",
    '[{"kills": 1}]',
    '{"kills": 1',
    '{"kills": 1,}',
    '{"kills": 01}',
    '{"kills": 1} x',
    '{"kills": 1}}',
    '{"kills": 1}]}',
    '{"kills": 1},null]}',
    '{"kills":1},null],"closed":true}',
    '{"kills": 1},{}],"other":[1',
    '{"kills": 1}, {"kills": 2}',
    '{"kills": 1}\n{"kills": 2}',
    "{'kills': 1}",
    '{"kills": 1, "kda": NaN}',
    '{"kills": 1, "unknown": "bad \\q escape"}',
    '{"kills": 1, "team": "raw \t tab"}',
    b'{"kills": 1, "team": "\xff"}',
]


def known(row):
    return {name: row[name] for name in schemas.EVENT_COLUMNS if row[name] is not None}


def test_payload_is_malformed_unless_single_valid_json_object(spark):
    messages = log(spark, *INVALID_JSON_OBJECTS)
    decoded = records(decode_events(messages))
    assert [(row["malformed"], known(row)) for row in decoded] == [(True, {})] * len(
        INVALID_JSON_OBJECTS
    )
    assert set(values(conform_events(messages), "verdict", "kills")) == {
        ("malformed", None)
    }


def test_invalid_field_does_not_affect_other_fields(spark):
    expected = {
        " {\n} ": {},
        '{"Kills": 1, "other": {"kills": 2}, "objection": 1, "deaths": 3}': {
            "deaths": 3
        },
        '{"kills": "1", "deaths": 2.0, "assists": 1e1, "gpm": true, "xpm": 5}': {
            "xpm": 5
        },
        '{"kills": 2147483648, "match_id": 2147483648}': {"match_id": 2**31},
        '{"match_id": 9223372036854775808, "kda": 3}': {"kda": 3.0},
        '{"kda": "NaN", "radiant_win": 1, "timestamp": 1741000000}': {},
        '{"kills": 1, "kills": 2}': {"kills": 2},
        '{"kills": 1, "kills": "x", "deaths": [], "deaths": 4}': {"deaths": 4},
        '{"team": [1, {"a": null}], "result": true}': {
            "team": '[1,{"a":null}]',
            "result": "true",
        },
        '{"player_name": 1.0}': {"player_name": "1.0"},
        '{"player_name": 1.0, "kills": "x"}': {"player_name": "1.0"},
        '{"kills": "x", "player_name": {"b": 1, "a": 2}}': {
            "player_name": '{"b":1,"a":2}'
        },
        '{"team": " \\u00e9\\"\\ud83d\\ude00", "level": ""}': {"team": ' é"\U0001f600'},
    }
    decoded = records(decode_events(log(spark, *expected)).orderBy("log_offset"))
    assert not any(row["malformed"] for row in decoded)
    assert list(map(known, decoded)) == list(expected.values())


def test_conform_casts_compatible_values_and_rejects_invalid_records(spark):
    castable = {
        "kills": "-3.9",
        "gpm": 2147483647.9,
        "kda": "1.5",
        "radiant_win": "true",
    }
    messages = log(
        spark,
        castable | {"team": 7, "timestamp": "2025-03-03T00:00:00Z", "extra": [1]},
        {"player_name": "[clan] ann", "match_id": "9223372036854775807"},
        {
            "xpm": "1e3",
            "gpm": 2**31,
            "kills": True,
            "radiant_win": "True",
            "level": " 1",
            "kda": 2,
        },
        {"team": ["Dire"]},
        {"timestamp": "pending", "kills": 1},
    )
    conformed = records(conform_events(messages).orderBy("log_offset"))
    cast_values = {"kills": -3, "gpm": 2**31 - 1, "kda": 1.5, "radiant_win": True}
    assert [(row["verdict"], row["bad_fields"], known(row)) for row in conformed] == [
        ("accepted", None, cast_values | {"team": "7", "timestamp": at()}),
        ("accepted", None, {"player_name": "[clan] ann", "match_id": 2**63 - 1}),
        ("rejected", "gpm,kills,level,radiant_win,xpm", {}),
        ("rejected", "team", {}),
        ("rejected", "timestamp", {}),
    ]


def test_conform_to_schema_splits_valid_and_rejected_rows(spark):
    df = make_df(
        spark,
        schemas.struct(kills=schemas.STRING),
        [{"kills": "3"}, {"kills": "x"}, {}],
    )
    valid_df, rejected_df = conform_to_schema(
        df, schemas.subset(schemas.EVENT, "kills")
    )
    assert (values(valid_df), values(rejected_df)) == ([(None,), (3,)], [("x",)])


def test_encoded_events_round_trip(spark, unruly_tables):
    source_df = Landing(spark, unruly_tables).player_events()
    events_by_id = {row["event_id"]: row for row in records(source_df)}
    encoded = encode_event_log(spark, unruly_tables).collect()
    assert sorted(record.event_id for record in encoded) == sorted(events_by_id)
    for record in encoded:
        event = {
            name: events_by_id[record.event_id][name] for name in schemas.EVENT_COLUMNS
        }
        event["timestamp"] = event["timestamp"] and event["timestamp"].isoformat()
        event["kda"] = event["kda"] if math.isfinite(event["kda"] or 0) else None
        assert list(json.loads(record.value).items()) == list(event.items())
        assert record.key == str(event["match_id"])
    key_partitions = {(record.key, record.log_partition) for record in encoded}
    assert len(key_partitions) == len(dict(key_partitions))
    assert set(dict(key_partitions).values()) == {0, 1, 2}


def test_offsets_increase_across_tasks_and_append_is_idempotent(spark, root):
    events = history(spark, *[{"match_id": i % 7} for i in range(20_000)])
    append_events(
        events.filter("event_id <= 40"), root, ["event_id"], BatchId("event_id", 40)
    )
    append_events(
        events.filter("event_id <= 40"), root, ["event_id"], BatchId("event_id", 40)
    )
    log_df = append_events_after(events, root, ["event_id"], 20_000).read()
    assert read_event_log(spark, root).count() == 20_000
    offsets = [offset for _, offset in values(log_df, "event_id", "log_offset")]
    assert offsets == sorted(set(offsets))
    assert len(log_df.inputFiles()) == 1 + 8


def test_log_compacts_appended_files_without_changing_records(spark, root, monkeypatch):
    monkeypatch.setattr(Table, "compact", partialmethod(Table.compact, max_folders=2))
    events = history(spark, {"match_id": 1}, {"match_id": 2})
    snapshots = []
    for batch_number in (0, 1, 2, 2):
        table = append_events(
            events, root, ["event_id"], BatchId("writer", batch_number)
        )
        snapshots.append(values(table.read()))
    assert len(table.folders()) == 1
    assert len(snapshots[3]) == 6 and snapshots[3][:4] == snapshots[1]


def test_kafka_topic_is_read_from_earliest_offset_as_log_records(spark):
    topic = KafkaTopic.from_address("kafka://one:9092,two:9092/events")
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    log_df = log(spark, {"kills": 1})
    messages = log_df.toDF("offset", "partition", "timestamp", "key", "value")
    assert records(
        topic.as_log(messages.withColumn("topic", lit("events")))
    ) == records(log_df)
    with pytest.raises(ValueError):
        KafkaTopic.from_address("kafka://one:9092")
