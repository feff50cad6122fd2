"""Incrementally update player totals from unprocessed log records."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    expr,
    lit,
    size,
    try_divide,
    unix_date,
)
from pyspark.sql.types import ArrayType

from matchlog.functions.clock import SECONDS_PER_DAY, utc_week
from matchlog.functions.game import count_wins
from matchlog.operators.stats import PLAYER_KEY, KDA_COMPONENTS
from matchlog.schemas import EVENT, INT, LONG, struct, subset
from matchlog.sources.event_log import decode_events
from matchlog.sources.tables import KeyedTable, TableLayout

_SUMMED_METRICS = (*KDA_COMPONENTS, "gpm")
_COUNTERS = (
    "games_played",
    "wins",
    *[f"total_{metric}" for metric in _SUMMED_METRICS],
    "gpm_games",
)
_TOTALS_LAYOUT = TableLayout(
    struct(
        subset(EVENT, *PLAYER_KEY),
        **dict.fromkeys(_COUNTERS, LONG),
        weeks=ArrayType(INT),
    ),
    keys=PLAYER_KEY,
    totals={name: f"sum({name})" for name in _COUNTERS}
    | {"weeks": "array_distinct(flatten(collect_list(weeks)))"},
)


class _Backlog(NamedTuple):
    """An offset range for each log partition, and the weeks in it that are still unprocessed.

    For JSON serialization, partition IDs are strings and weeks are the epoch day of their Monday.
    """

    after: dict[str, int]
    through: dict[str, int]
    weeks: list[int]


def _is_after_offsets(offsets: Mapping[str, int]) -> Column:
    """Build a pushdown-compatible predicate for records past their partition's offset."""
    if not offsets:
        return lit(True)
    offset_predicates = [
        f"(log_partition = {partition} AND log_offset > {offset})"
        for partition, offset in offsets.items()
    ]
    new_partition_predicate = " AND ".join(
        f"log_partition != {partition}" for partition in offsets
    )
    return expr(" OR ".join([*offset_predicates, f"({new_partition_predicate})"]))


def _get_backlog(log: DataFrame, start_offsets: dict[str, int]) -> _Backlog:
    week = unix_date(utc_week("appended_at"))
    unprocessed = log.filter(_is_after_offsets(start_offsets)).groupBy("log_partition")
    partition_stats = unprocessed.agg(F.max("log_offset"), collect_set(week)).collect()
    end_offsets = start_offsets | {
        str(partition): offset for partition, offset, _ in partition_stats
    }
    return _Backlog(
        start_offsets,
        end_offsets,
        sorted({week for *_, weeks in partition_stats for week in weeks}),
    )


def _apply_increments(table: KeyedTable, log: DataFrame, backlog: _Backlog) -> None:
    records = log.filter(
        _is_after_offsets(backlog.after) & ~_is_after_offsets(backlog.through)
    )
    events = decode_events(records, [*PLAYER_KEY, "result", *_SUMMED_METRICS])
    agg_exprs = [
        count("*").alias("games_played"),
        count_wins().alias("wins"),
        *[F.sum(metric).alias(f"total_{metric}") for metric in _SUMMED_METRICS],
        count("gpm").alias("gpm_games"),
    ]
    for weeks_processed, week in enumerate(backlog.weeks, start=1):
        start, end = (
            f"timestamp_seconds({day * SECONDS_PER_DAY})" for day in (week, week + 7)
        )
        week_events = events.filter(f"appended_at >= {start} AND appended_at < {end}")
        increment = week_events.groupBy(*PLAYER_KEY).agg(
            *agg_exprs, lit([week]).alias("weeks")
        )
        table.upsert(
            increment, backlog=backlog._replace(weeks=backlog.weeks[weeks_processed:])
        )


def update_player_totals(log: DataFrame, root: str) -> DataFrame:
    """Add unprocessed log records to the stored totals, one week at a time, and return the totals.

    Each increment is committed atomically with the remaining backlog, so the next run resumes an
    interrupted one without double counting. ``increments`` counts the weeks that
    contributed to a player's row.
    """
    table = KeyedTable(log.sparkSession, f"{root}/player_totals", _TOTALS_LAYOUT)
    checkpoint = _Backlog(*table.progress.get("backlog", ({}, {}, [])))
    for backlog in (checkpoint, _get_backlog(log, checkpoint.through)):
        if backlog.weeks:
            _apply_increments(table, log, backlog)
    return table.read().select(
        *PLAYER_KEY,
        "games_played",
        "wins",
        *[f"total_{metric}" for metric in KDA_COMPONENTS],
        try_divide("total_gpm", "gpm_games").alias("avg_gpm"),
        size("weeks").cast("long").alias("increments"),
    )
