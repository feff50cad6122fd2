"""Draft pick recommendations based on hero win rates, synergies and counters."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    expr,
    lit,
    pandas_udf,
    posexplode,
    size,
)

from matchlog.analytics.lineups import aggregate_hero_pairs
from matchlog.functions.game import NO_HERO
from matchlog.functions.matrices import (
    MAX_MATRIX_HEROES,
    top_n_columns,
    build_membership_matrix,
)
from matchlog.operators.latest import top_per_key
from matchlog.sources.scratch import materialize

TEAM_SIZE = 5
# Smoothing priors: each estimate includes this many pseudo-games with zero effect. Pairs need a
# stronger prior because there are many more of them.
HERO_PRIOR_GAMES = 100
PAIR_PRIOR_GAMES = 1000

ALONE, WITH, AGAINST = "alone", "with", "against"

# Maps each component of a pick's gain to the relation whose effects it sums.
_GAIN_COMPONENTS = {"strength": ALONE, "synergy": WITH, "counter": AGAINST}
_GAIN_SQL = " + ".join(_GAIN_COMPONENTS)


def pick_effects(lineups: DataFrame) -> DataFrame:
    """Estimate the effect of picking ``hero_id`` on win probability from materialized lineups.

    ``relation`` is ``alone`` for the hero's main effect, or ``with`` or ``against`` for its
    interaction with ``other_id`` beyond the two heroes' main effects.
    """
    main_effects = (
        aggregate_hero_pairs(lineups, array(lit(NO_HERO)))
        .withColumn(
            "effect", expr(f"(wins - games / 2) / (games + {HERO_PRIOR_GAMES})")
        )
        .select("hero_id", lit(ALONE).alias("relation"), "other_id", "effect")
    )
    allies = aggregate_hero_pairs(lineups, col("heroes")).withColumn(
        "relation", lit(WITH)
    )
    enemies = aggregate_hero_pairs(lineups, col("enemies")).withColumn(
        "relation", lit(AGAINST)
    )
    expected_sql = f"0.5D + ours + if(relation = '{WITH}', theirs, -theirs)"
    pair_effects = (
        allies.unionByName(enemies)
        .where("hero_id != other_id")
        .join(main_effects.selectExpr("hero_id", "effect AS ours"), "hero_id")
        .join(
            main_effects.selectExpr("hero_id AS other_id", "effect AS theirs"),
            "other_id",
        )
        .withColumn(
            "effect",
            expr(f"(wins - games * ({expected_sql})) / (games + {PAIR_PRIOR_GAMES})"),
        )
    )
    return materialize(
        main_effects.unionByName(pair_effects.select(*main_effects.columns)),
        "pick-effects",
    )


def _recommend_by_join(
    drafts: DataFrame, keys: list[str], effects: DataFrame, n: int
) -> DataFrame:
    relations_sql = (
        f"'{ALONE}', array({NO_HERO}), '{WITH}', heroes, '{AGAINST}', enemies"
    )
    component_sums = [
        expr(f"sum(if(relation = '{relation}', effect, 0))").alias(component)
        for component, relation in _GAIN_COMPONENTS.items()
    ]
    candidates = (
        drafts.selectExpr("*", f"explode(map({relations_sql})) AS (relation, others)")
        .withColumn("other_id", explode("others"))
        .join(effects, ["relation", "other_id"])
        .where(
            "NOT array_contains(heroes, hero_id) AND NOT array_contains(enemies, hero_id)"
        )
        .groupBy(*keys, "hero_id")
        .agg(*component_sums)
    )
    return top_per_key(candidates, keys, [expr(_GAIN_SQL).desc(), "hero_id"], n)


def _recommend_by_matrix(drafts: DataFrame, effects: DataFrame, n: int) -> DataFrame:
    effects_pdf = effects.toArrow().to_pandas()
    ids = np.unique(effects_pdf.hero_id)
    matrices = []
    for relation, other_ids in zip(
        _GAIN_COMPONENTS.values(), (np.array([NO_HERO]), ids, ids)
    ):
        rows = effects_pdf[effects_pdf.relation == relation]
        matrix = np.zeros((len(other_ids), len(ids)))
        matrix[
            other_ids.searchsorted(rows.other_id), ids.searchsorted(rows.hero_id)
        ] = rows.effect
        matrices.append(matrix)
    broadcast_matrices = drafts.sparkSession.sparkContext.broadcast(matrices)
    fields = ", ".join(f"{component} ARRAY<DOUBLE>" for component in _GAIN_COMPONENTS)

    @pandas_udf(f"hero_id ARRAY<INT>, {fields}")
    def select_top_picks(heroes: pd.Series, enemies: pd.Series) -> pd.DataFrame:
        strength, synergy, counter = broadcast_matrices.value
        ally_mask = build_membership_matrix(heroes, ids)
        enemy_mask = build_membership_matrix(enemies, ids)
        components = [
            strength.repeat(len(heroes), axis=0),
            ally_mask @ synergy,
            enemy_mask @ counter,
        ]
        top_columns = top_n_columns(sum(components), ally_mask | enemy_mask, n)
        picks = {"hero_id": [ids[columns] for columns in top_columns]}
        for name, component in zip(_GAIN_COMPONENTS, components):
            picks[name] = [row[columns] for row, columns in zip(component, top_columns)]
        return pd.DataFrame(picks)

    scored = drafts.withColumn("best", select_top_picks("heroes", "enemies")).select(
        "*", "best.*"
    )
    picks = posexplode(arrays_zip("hero_id", *_GAIN_COMPONENTS)).alias("index", "pick")
    return scored.select(*drafts.columns, picks).selectExpr(
        "*", "index + 1 AS place", "pick.*"
    )


def recommend_picks(
    drafts: DataFrame,
    effects: DataFrame,
    n: int = 3,
    max_matrix_heroes: int = MAX_MATRIX_HEROES,
) -> DataFrame:
    """Return the top ``n`` available heroes per draft, with the win ``gain`` and its components.

    ``drafts`` has the array columns ``heroes`` and ``enemies``; its other columns form the draft
    key. Effects are broadcast as matrices for up to ``max_matrix_heroes`` heroes, and joined
    otherwise.
    """
    keys = [name for name in drafts.columns if name not in ("heroes", "enemies")]
    if 0 < effects.where(col("relation") == ALONE).count() <= max_matrix_heroes:
        top_picks = _recommend_by_matrix(drafts, effects, n)
    else:
        top_picks = _recommend_by_join(drafts, keys, effects, n)
    return top_picks.select(
        *keys, "place", "hero_id", expr(_GAIN_SQL).alias("gain"), *_GAIN_COMPONENTS
    )


def draft_pick_advice(lineups: DataFrame, n: int = 3) -> DataFrame:
    """Estimate pick effects from complete lineups and recommend picks for incomplete ones."""
    lineups = materialize(lineups, "lineups")
    is_complete = size("heroes") >= TEAM_SIZE
    drafts = lineups.where(~is_complete).select("match_id", "side", "heroes", "enemies")
    return recommend_picks(drafts, pick_effects(lineups.where(is_complete)), n)
