"""Flatten nested match documents into one enriched event per player.

These transformations are stateless and do not shuffle, so they work in both batch and streaming.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, lit, posexplode

from matchlog.functions import game
from matchlog.schemas import EVENT, EVENT_COLUMNS, INT, LONG, struct

# Maps player fields to their event column names, where the two differ.
RENAMED_FIELDS = {"gold_per_min": "gpm", "xp_per_min": "xpm"}
# The columns that identify an event from a landed document and order its versions.
FETCH_ORDER_SCHEMA = struct(fetch_id=LONG, player_pos=INT)


def explode_players(matches: DataFrame) -> DataFrame:
    """Explode ``players`` into rows with a zero-based ``player_pos`` and the match fields."""
    exploded = matches.select("*", posexplode("players").alias("player_pos", "player"))
    return exploded.select("*", "player.*").drop("players", "player")


def drop_unpicked(players: DataFrame) -> DataFrame:
    """Filter out players who left before picking a hero."""
    return players.filter(game.has_hero())


def apply_defaults(players: DataFrame) -> DataFrame:
    """Rename player fields to their event column names and fill null integers with 0.

    The match id, the account id and the winner have no default and stay null.
    """
    int_cols = [field.name for field in EVENT if field.dataType == INT]
    renamed = players.withColumnsRenamed(RENAMED_FIELDS)
    return renamed.withColumns(
        {name: expr(f"coalesce({name}, 0)") for name in int_cols}
    )


def enrich_hero_names(players: DataFrame, heroes: DataFrame) -> DataFrame:
    """Add ``hero_name`` from the hero dimension, with a placeholder for unmatched heroes."""
    joined = players.join(heroes, "hero_id", "left")
    return joined.withColumn("hero_name", game.hero_display_name())


def add_event_metadata(players: DataFrame, event_ts: Column | None = None) -> DataFrame:
    """Add ``event_type`` and ``timestamp``, which defaults to the ingestion time."""
    timestamp = current_timestamp() if event_ts is None else event_ts
    return players.withColumns(
        {"timestamp": timestamp, "event_type": lit(game.EVENT_TYPE)}
    )


def flatten_matches(
    matches: DataFrame,
    heroes: DataFrame,
    event_ts: Column | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Flatten matches into one event per player who picked a hero.

    Args:
        matches: Rows with the fields of a match document.
        heroes: The hero dimension, from ``load_hero_dimension``.
        event_ts: The event timestamp, such as the fetch time.
        extra_cols: Columns of ``matches``, or ``player_pos``, to select before the event columns.
    """
    players = apply_defaults(drop_unpicked(explode_players(matches)))
    derived = {
        "player_name": game.player_display_name(),
        "team": game.assign_team(),
        "result": game.match_result(),
        "kda": game.kda_ratio(),
    }
    events = add_event_metadata(
        enrich_hero_names(players, heroes), event_ts
    ).withColumns(derived)
    return events.select(*extra_cols, *EVENT_COLUMNS)


def flatten_fetches(documents: DataFrame, heroes: DataFrame) -> DataFrame:
    """Flatten landed documents into events, using the fetch time as the event timestamp."""
    return flatten_matches(
        documents, heroes, col("fetched_at"), FETCH_ORDER_SCHEMA.names
    )
