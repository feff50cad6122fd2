"""Draft analytics: pre-match picks and bans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matchlog.functions.game import DIRE, RADIANT
from matchlog.operators.latest import latest, filter_not_null

_IS_COMPLETE_ACTION_SQL = (
    "it -> it.is_pick IS NOT NULL AND it.radiant IS NOT NULL AND it.hero_id > 0"
)
_IS_FIRST_HERO_ACTION_SQL = (
    "(it, turn) -> array_position(actions.hero_id, it.hero_id) = turn + 1"
)


def get_latest_drafts(drafts: DataFrame) -> DataFrame:
    """Return the latest draft per match, keeping only the first complete action for each hero.

    Drafts with a null ``match_id`` or no complete actions are dropped.
    """
    return (
        latest(filter_not_null(drafts, "match_id"), ["match_id"], ["draft_id"])
        .withColumn("actions", expr(f"filter(actions, {_IS_COMPLETE_ACTION_SQL})"))
        .filter("size(actions) > 0")
        .withColumn("actions", expr(f"filter(actions, {_IS_FIRST_HERO_ACTION_SQL})"))
    )


def hero_draft_priority(drafts: DataFrame) -> DataFrame:
    """Compute pick and ban statistics per hero and game mode from the latest drafts.

    Picks alone understate the priority of a frequently banned hero. ``contest_rate`` counts picks
    and bans, and ``open_pick_rate`` is the pick rate in drafts where the hero was not banned. Rates
    are percentages. Unknown winners lower ``win_rate``.
    """
    actions = drafts.selectExpr(
        "game_mode",
        "radiant_win",
        "array_position(actions.is_pick, true) - 1 AS first_pick",
        "posexplode(actions) AS (turn, action)",
    )
    hero_counts = actions.groupBy("game_mode", "action.hero_id").agg(
        expr("count_if(turn = 0)").alias("opened"),
        expr("count_if(action.is_pick)").alias("picks"),
        expr("count_if(NOT action.is_pick)").alias("bans"),
        expr("count_if(turn = first_pick)").alias("first_picks"),
        expr("count_if(action.is_pick AND action.radiant = radiant_win)").alias("wins"),
    )
    # Each draft has exactly one first action, so this small aggregate sums to the drafts per mode.
    stats = hero_counts.withColumn(
        "drafts", F.sum("opened").over(Window.partitionBy("game_mode"))
    )
    return stats.selectExpr(
        "game_mode",
        "hero_id",
        "drafts",
        "picks",
        "bans",
        "first_picks",
        "100 * (picks + bans) / drafts AS contest_rate",
        "try_divide(100 * picks, drafts - bans) AS open_pick_rate",
        "try_divide(100 * wins, picks) AS win_rate",
    )


def drafted_lineups(drafts: DataFrame) -> DataFrame:
    """Return both lineups of each latest draft with a known winner, for pick recommendations."""
    radiant_sql, dire_sql = (
        f"filter(actions, it -> it.is_pick AND it.radiant = {is_radiant}).hero_id"
        for is_radiant in (True, False)
    )
    stack_args = f"'{RADIANT}', radiant, dire, radiant_win, '{DIRE}', dire, radiant, NOT radiant_win"
    return (
        filter_not_null(drafts, "radiant_win")
        .selectExpr("*", f"{radiant_sql} AS radiant", f"{dire_sql} AS dire")
        .selectExpr(
            "match_id", f"stack(2, {stack_args}) AS (side, heroes, enemies, won)"
        )
    )
