"""Game rules as column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    format_string,
    lit,
    when,
)

from matchlog.functions.rounding import round_half_even

# Values used in the event wire format.
EVENT_TYPE = "MATCH_END"
RADIANT, DIRE = "Radiant", "Dire"
WIN, LOSS, UNKNOWN = "WIN", "LOSS", "UNKNOWN"
ANONYMOUS = "Anonymous"
UNKNOWN_HERO = "Unknown Hero (%d)"
NULL_TEXT = "None"
NO_HERO = 0
FIRST_DIRE_SLOT = 128
SLOTS = (0, 1, 2, 3, 4, 128, 129, 130, 131, 132)


def is_radiant(player_slot: str = "player_slot") -> Column:
    """Return whether a slot is on the Radiant team."""
    return col(player_slot) < FIRST_DIRE_SLOT


def has_hero(hero_id: str = "hero_id") -> Column:
    """Return whether the player picked a hero; never null."""
    return coalesce(hero_id, lit(NO_HERO)) != NO_HERO


def is_win() -> Column:
    """Return whether an event's result is a win; never null."""
    return col("result").eqNullSafe(WIN)


def is_decided() -> Column:
    """Return whether an event's result is a win or a loss."""
    return col("result").isin(WIN, LOSS)


def count_wins() -> Column:
    """Return an aggregate expression that counts winning events."""
    return count_if(is_win())


def assign_team(player_slot: str = "player_slot") -> Column:
    """Return the team name for a slot."""
    return when(is_radiant(player_slot), RADIANT).otherwise(DIRE)


def match_result(
    player_slot: str = "player_slot", radiant_win: str = "radiant_win"
) -> Column:
    """Return the match result for the player in a slot."""
    radiant_won = col(radiant_win)
    return (
        when(radiant_won.isNull(), UNKNOWN)
        .when(radiant_won == is_radiant(player_slot), WIN)
        .otherwise(LOSS)
    )


def kda_sql(
    kills: str = "kills", deaths: str = "deaths", assists: str = "assists"
) -> str:
    """Return SQL for the unrounded KDA ratio, treating zero deaths as one."""
    return f"(bigint({kills}) + {assists}) / greatest({deaths}, 1)"


def kda_ratio(
    kills: str = "kills", deaths: str = "deaths", assists: str = "assists"
) -> Column:
    """Return the KDA ratio rounded to two decimal places, as stored in events."""
    return round_half_even(kda_sql(kills, deaths, assists))


def player_display_name(personaname: str = "personaname") -> Column:
    """Return the untrimmed player name, or ``Anonymous`` if it is null or empty."""
    name = col(personaname)
    return when(name != "", name).otherwise(ANONYMOUS)


def hero_display_name(hero_id: str = "hero_id", hero_name: str = "hero_name") -> Column:
    """Return the hero name, or a placeholder with the ID if the dimension table has no name."""
    return coalesce(hero_name, format_string(UNKNOWN_HERO, hero_id))


def spelled(value: str) -> Column:
    """Cast a value to a string for IDs, log keys and log lines, rendering null as ``None``."""
    return expr(f"coalesce(string({value}), '{NULL_TEXT}')")
