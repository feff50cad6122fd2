"""Data quality checks to run on stored events before relying on downstream statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    lag,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from matchlog.functions import game
from matchlog.operators.latest import (
    current_events,
    deduplicate_by_key,
    latest,
    filter_not_null,
)
from matchlog.operators.rosters import is_colocated
from matchlog.operators.timeline import Timeline
from matchlog.schemas import (
    DOUBLE,
    EVENT,
    EVENT_KEY,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LOG_ORDER,
    LONG,
    STRING,
)
from matchlog.sources.event_log import decode_events
from matchlog.sources.scratch import materialize

RECONCILED_FIELDS = (
    "account_id",
    "assists",
    "deaths",
    "duration",
    "gpm",
    "hero_id",
    "hero_name",
    "kills",
    "player_name",
    "result",
)
TRACKED_FIELDS = (
    "duration",
    "radiant_win",
    "account_id",
    "player_name",
    "result",
    "hero_id",
    "hero_name",
    "kills",
    "deaths",
    "assists",
    "hero_damage",
    "tower_damage",
)
# KDA is stored to two decimal places, so its rounding error is at most 0.005.
KDA_TOLERANCE = 0.00501

# SQL templates that losslessly encode each data type as a (number, text) pair.
_PROFILE_SQL_BY_TYPE = {
    INT: "bigint({0}), string(NULL)",
    LONG: "{0}, string(NULL)",
    BOOLEAN: "bigint({0}), string(NULL)",
    TIMESTAMP: "unix_micros({0}), string(NULL)",
    DOUBLE: "bigint(NULL), string({0} + 0D)",
    STRING: "bigint(NULL), {0}",
}


def match_integrity_audit(events: DataFrame) -> DataFrame:
    """Count integrity violations per match in the current events.

    ``sound`` is true if a match has ten players, one header version and no violations.
    """

    def count_distinct(column: Column | str) -> Column:
        # collect_set avoids an extra shuffle, but would put a skewed match's values in one row.
        return (
            size(collect_set(column)).cast("long")
            if is_colocated(events)
            else F.count_distinct(column)
        )

    header = struct(
        "duration", "game_mode", "radiant_score", "dire_score", "radiant_win"
    )
    is_kda_valid = expr(
        f"deaths IS NOT NULL AND abs(kda - {game.kda_sql()}) <= {KDA_TOLERANCE}D"
    )
    counts = {
        "players": F.count("*"),
        "bad_slots": count_if(~col("player_slot").isin(*game.SLOTS)),
        "unpicked": count_if(~game.has_hero()),
        "repeated_accounts": F.count("account_id") - count_distinct("account_id"),
        "header_versions": count_distinct(header),
        "wrong_team": count_if(~game.assign_team().eqNullSafe(col("team"))),
        "wrong_result": count_if(~game.match_result().eqNullSafe(col("result"))),
        "wrong_kda": count_if(~is_kda_valid.eqNullSafe(True)),
    }
    expected = dict.fromkeys(counts, 0) | {
        "players": len(game.SLOTS),
        "header_versions": 1,
    }
    is_valid = expr(
        " AND ".join(f"{name} = {value}" for name, value in expected.items())
    )
    audited = events.groupBy("match_id").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return audited.withColumn("sound", is_valid)


def reconcile_log_and_table(log: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile the log with the event table, reporting slot counts and mismatches per match.

    The two are written independently, so either can be missing an event or have a stale version.
    """
    messages = filter_not_null(
        decode_events(log, [*EVENT_KEY, *RECONCILED_FIELDS]), *EVENT_KEY
    )
    fields = struct(*RECONCILED_FIELDS)
    log_events = latest(messages, EVENT_KEY, LOG_ORDER).select(
        *EVENT_KEY, fields.alias("logged")
    )
    table_events = current_events(history).select(*EVENT_KEY, fields.alias("stored"))
    slots = log_events.join(table_events, list(EVENT_KEY), "full")
    mismatched_fields_sql = ", ".join(
        f"if(max(logged != stored AND NOT logged.{name} <=> stored.{name}), '{name}', NULL)"
        for name in RECONCILED_FIELDS
    )
    return slots.groupBy("match_id").agg(
        expr("count_if(logged = stored)").alias("same_slots"),
        expr("count_if(logged != stored)").alias("different_slots"),
        expr("count_if(stored IS NULL)").alias("log_only"),
        expr("count_if(logged IS NULL)").alias("table_only"),
        expr(f"concat_ws(',', {mismatched_fields_sql})").alias("fields"),
    )


def refetch_changes(
    history: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Build a change feed with one row per field changed between consecutive event versions.

    Most events are written once, so multi-version events are first identified using only their IDs.
    """
    versions = filter_not_null(history, *EVENT_KEY).select(
        *EVENT_KEY, "event_id", *fields
    )
    updated_keys = (
        versions.groupBy(*EVENT_KEY)
        .agg(expr("min(event_id) < max(event_id)").alias("rewritten"))
        .filter("rewritten")
    )
    versions = deduplicate_by_key(
        versions.join(updated_keys, list(EVENT_KEY), "semi"), "event_id"
    )
    timeline = Timeline.of(
        materialize(versions, "versions"), EVENT_KEY, ["event_id"], stored=True
    )
    with_previous = timeline.look_back(
        1, lambda window: {"old": lag(struct("event_id", *fields)).over(window)}
    )
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string({name})" for name in fields
    )
    return (
        filter_not_null(with_previous.rows, "old")
        .selectExpr(
            *EVENT_KEY,
            "event_id",
            "old.event_id AS previous_event_id",
            f"stack({len(fields)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def event_column_profile(events: DataFrame) -> DataFrame:
    """Profile each event column: null count, exact cardinality, top value frequency and range.

    All columns are profiled in a single scan by unpivoting them and counting their values.
    """
    stack_args = ", ".join(
        f"{index}, {_PROFILE_SQL_BY_TYPE[field.dataType].format(field.name)}"
        for index, field in enumerate(EVENT)
    )
    unpivoted = events.selectExpr(
        f"stack({len(EVENT)}, {stack_args}) AS (position, number, text)"
    )
    is_null = expr("number IS NULL AND text IS NULL")
    profiles = (
        unpivoted.groupBy("position", "number", "text")
        .count()
        .groupBy("position")
        .agg(
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(~is_null, col("count"))).alias("top_count"),
            F.min("number").alias("least"),
            F.max("number").alias("greatest"),
        )
    )
    column_names = posexplode(lit(EVENT.names)).alias("position", "column_name")
    is_integer = col("column_name").isin(
        [f.name for f in EVENT if f.dataType in (INT, LONG)]
    )
    columns = events.sparkSession.range(1, numPartitions=1).select(column_names)
    return columns.join(profiles, "position", "left").select(
        "column_name",
        *[
            zeroifnull(name).alias(name)
            for name in ("null_count", "distinct_count", "top_count")
        ],
        when(is_integer, col("least")).alias("min_value"),
        when(is_integer, col("greatest")).alias("max_value"),
    )
