"""Evaluate models on held-out data or on synthetic games with known effects."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import array_remove, col, explode, expr

from matchlog.analytics.drafts import get_latest_drafts, drafted_lineups
from matchlog.analytics.lineups import lineups
from matchlog.models import alternates, matches
from matchlog.models.drafting import recommend_picks, draft_pick_advice, pick_effects
from matchlog.models.playstyles import STYLE_METRICS, playstyle_clusters
from matchlog.models.recommendations import hero_recommendations
from matchlog.models.similarity import similar_players
from matchlog.operators.rosters import current_rosters
from matchlog.queries.predictions import HISTORY_END
from matchlog.sources.landing import Landing
from matchlog.sources.scratch import materialize
from tests.compare import assert_tables_equal
from tests.rows import at, history, values

HOLDOUT_PREDICATE = "match_id % 5 = 0"


@pytest.fixture(scope="module")
def events(spark, sample_tables):
    return materialize(Landing(spark, sample_tables).current_events(), "events")


def picks_by_account(events):
    picks = defaultdict(list)
    for account, hero in values(events.where("hero_id != 0"), "account_id", "hero_id"):
        if account is not None:
            picks[account].append(hero)
    return picks


def assert_same_predictions(first, second, column):
    before, after = (
        dict(values(model.predictions, "match_id", column)) for model in (first, second)
    )
    assert after == pytest.approx(before, rel=1e-6)


def test_draft_model_beats_chance_without_label_leakage(spark, events, root):
    trained = matches.draft_win_model(events, root)
    test = trained.predictions.where("split = 'test'").toArrow().to_pandas()
    win_scores = test.p_radiant[test.radiant_win]
    loss_scores = test.p_radiant[~test.radiant_win]
    auc = np.greater.outer(win_scores.to_numpy(), loss_scores.to_numpy()).mean()
    assert auc > 0.6
    assert trained.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)

    unseen_draft = spark.sql("SELECT array(9999) AS radiant, array(9998) AS dire")
    scored = PipelineModel.load(root).transform(
        unseen_draft.select(matches.draft_tokens())
    )
    assert scored.first().probability[1] == pytest.approx(0.5, abs=0.1)

    flipped = events.withColumn(
        "radiant_win", expr(f"radiant_win != ({HOLDOUT_PREDICATE})")
    )
    assert_same_predictions(trained, matches.draft_win_model(flipped), "p_radiant")


def test_duration_model_beats_per_mode_mean_baseline(events, root):
    trained = matches.match_duration_model(events, root)
    predictions = trained.predictions.toArrow().to_pandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    mae = (test.predicted_duration - test.duration).abs().mean()
    mode_means = test.game_mode.map(train.groupby("game_mode").duration.mean())
    assert mae < 0.85 * (train.duration.mean() - test.duration).abs().mean()
    assert mae < (mode_means - test.duration).abs().mean()
    assert trained.quality == {"mean_absolute_error": pytest.approx(mae)}
    assert (predictions.predicted_duration > 0).all()

    altered = events.withColumn(
        "duration", expr(f"if({HOLDOUT_PREDICATE}, 60, duration)")
    )
    assert_same_predictions(
        trained, matches.match_duration_model(altered), "predicted_duration"
    )


def test_winners_are_inferred_from_metrics_only(events):
    trained = matches.infer_unknown_winners(events.drop("result", "team"))
    test = trained.predictions.where("split = 'test'").toArrow().to_pandas()
    assert ((test.p_radiant >= 0.5) == test.radiant_win).mean() > 0.85
    assert trained.predictions.where(
        "filled_win IS NULL OR filled_win != radiant_win"
    ).isEmpty()

    flipped = events.withColumn(
        "radiant_win", expr(f"radiant_win != ({HOLDOUT_PREDICATE})")
    )
    assert_same_predictions(
        trained, matches.infer_unknown_winners(flipped), "p_radiant"
    )


@pytest.mark.parametrize(
    "model",
    [
        matches.draft_win_model,
        matches.match_duration_model,
        matches.infer_unknown_winners,
    ],
)
def test_models_train_on_single_minimal_match(spark, model):
    predictions = model(
        history(spark, {"radiant_win": True, "duration": 60}, {})
    ).predictions
    (column,) = [name for name, dtype in predictions.dtypes if dtype == "double"]
    assert [0 < value < 61 for (value,) in values(predictions, column)] == [True, True]


def test_playstyle_clusters_are_compact(events):
    result = (
        playstyle_clusters(events)
        .toArrow()
        .to_pandas()
        .set_index("account_id")
        .sort_index()
    )
    games = events.select("account_id", *STYLE_METRICS).dropna().toArrow().to_pandas()
    by_account = games.groupby("account_id")
    means = by_account.mean()[by_account.size() >= 5]
    features = (means - means.mean()) / means.std(ddof=0)
    centroids = features.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert list(result.distance) == pytest.approx(
        distances[range(len(result)), result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.55 * (features**2).sum().sum()


def test_recommendations_beat_popularity_baseline(events):
    is_train = col("timestamp") < HISTORY_END
    train = picks_by_account(events.where(is_train))
    test = picks_by_account(events.where(~is_train))
    player_counts = Counter(hero for picks in train.values() for hero in set(picks))
    popular_heroes = sorted(
        player_counts, key=lambda hero: (-player_counts[hero], hero)
    )
    eligible_accounts = [account for account, picks in train.items() if len(picks) >= 5]
    baseline_hits = sum(
        hero in test[account]
        for account in eligible_accounts
        for hero in [hero for hero in popular_heroes if hero not in train[account]][:5]
    )
    recommendations = hero_recommendations(events, HISTORY_END).collect()
    assert Counter(row.account_id for row in recommendations) == dict.fromkeys(
        eligible_accounts, 5
    )
    for row in recommendations:
        assert row.hero_id not in train[row.account_id]
        assert row.hit == (row.hero_id in test[row.account_id])
    assert sum(row.hit for row in recommendations) > baseline_hits


def test_recommends_only_unplayed_heroes_from_training_data(spark):
    games = [(1, 10, 0), (2, 10, 0), (2, 20, 0), (1, 20, 2), (1, 30, 2)]
    rows = [
        {"account_id": a, "hero_id": hero, "timestamp": at(days=day)}
        for a, hero, day in games
    ]
    recommendations = hero_recommendations(
        history(spark, *rows), at(days=1), min_games=1
    )
    assert values(recommendations) == [(1, 1, 1, 20, True)]


def test_recommendations_consider_all_heroes_in_large_catalog(spark):
    games = [(1, hero) for hero in range(1, 1025)] + [
        (hero + 1, hero) for hero in range(1, 1031)
    ]
    rows = [
        {"account_id": account, "hero_id": hero, "timestamp": at()}
        for account, hero in games
    ]
    recommendations = hero_recommendations(history(spark, *rows), at(days=1))
    assert values(recommendations, "account_id", "hero_id") == [
        (1, hero) for hero in range(1025, 1030)
    ]


def test_similar_players_are_near_optimal_with_small_blocks(events):
    pools = {account: set(picks) for account, picks in picks_by_account(events).items()}
    pools = {account: pool for account, pool in pools.items() if len(pool) >= 10}

    def jaccard(a, b):
        return len(pools[a] & pools[b]) / len(pools[a] | pools[b])

    neighbors = similar_players(events, block_size=16).collect()
    assert Counter(row.account_id for row in neighbors) == dict.fromkeys(pools, 5)
    assert len({(row.account_id, row.similar_id) for row in neighbors}) == len(
        neighbors
    )
    for row in neighbors:
        assert row.similar_id != row.account_id
        assert row.similarity == jaccard(row.account_id, row.similar_id)
    optimal_total = sum(
        sum(sorted(jaccard(a, b) for b in pools if b != a)[-5:]) for a in pools
    )
    assert sum(row.similarity for row in neighbors) >= 0.9 * optimal_total


def test_pick_advice_recovers_injected_synergy_and_counter(spark):
    def advantage(allies, enemies):
        return (1 in allies and 2 in allies) + (3 in allies and 4 in enemies)

    rng, rows = random.Random(1), []
    for match in range(3000):
        picked = rng.sample(range(1, 15), 10)
        radiant, dire = picked[:5], picked[5:]
        radiant_wins = rng.random() < 0.5 + 0.4 * (
            advantage(radiant, dire) - advantage(dire, radiant)
        )
        for slot, hero in zip([*range(5), *range(128, 133)], picked):
            result = "WIN" if (slot < 128) == radiant_wins else "LOSS"
            rows.append(
                {
                    "match_id": match,
                    "player_slot": slot,
                    "hero_id": hero,
                    "result": result,
                }
            )
    for match, slot, hero in [(-1, 0, 1), (-1, 128, 9), (-2, 0, 9), (-2, 128, 4)]:
        rows.append({"match_id": match, "player_slot": slot, "hero_id": hero})
    recommendations = draft_pick_advice(lineups(history(spark, *rows)), n=1).where(
        "side = 'Radiant'"
    )
    assert values(recommendations, "match_id", "hero_id") == [(-2, 3), (-1, 2)]


def test_join_fallback_matches_matrix_recommendations(spark, unruly_tables):
    teams = materialize(
        lineups(Landing(spark, unruly_tables).current_events()), "lineups"
    )
    effects = pick_effects(teams.where("NOT array_contains(heroes, 5)"))
    by_matrix, by_join = (
        recommend_picks(teams, effects, 8, limit).toArrow() for limit in (99, 3)
    )
    assert_tables_equal(by_matrix, by_join)


def test_top_three_picks_beat_win_rate_baseline(spark, large_tables):
    # One pick shifts win probability by a few points, so measuring it takes thousands of samples.
    teams = drafted_lineups(
        get_latest_drafts(Landing(spark, large_tables).match_drafts())
    )
    teams = materialize(teams.where("size(heroes) = 5"), "lineups")
    picks = teams.where("match_id % 2 = 0").withColumn("picked", explode("heroes"))
    drafts = picks.withColumn("heroes", array_remove("heroes", col("picked")))

    def compute_win_rate(effects):
        results = values(
            recommend_picks(drafts, effects).where("hero_id = picked"), "won"
        )
        assert len(results) > 1000
        return np.mean(results)

    effects = pick_effects(teams.where("match_id % 2 = 1"))
    win_rate = compute_win_rate(effects)
    baseline = compute_win_rate(effects.where("relation = 'alone'"))
    assert win_rate > baseline + 0.02 > 0.52


def games_of(draw, account, days, skill, hero=1, **columns):
    return [
        {"account_id": account, "timestamp": at(days=day), "hero_id": hero}
        | {metric: round(draw.gauss(skill, 30)) for metric in alternates.SKILL_METRICS}
        | columns
        for day in days
    ]


def test_detects_alternate_accounts_without_labeling_old_accounts_new(spark):
    rng = random.Random(1)
    make_games = partial(games_of, rng)
    rows = make_games(101, range(5), 700)
    for account in range(100):
        rows += make_games(account, range(15), rng.uniform(450, 550), account % 2 + 1)
    rows += make_games(102, range(10), 450) + make_games(
        102, range(10, 15), 700, hero=2
    )
    rows += make_games(103, range(15), 700) + make_games(104, range(20, 25), 510)
    rows += make_games(105, range(20, 32), 700) + make_games(106, range(20, 25), 700)
    rows += make_games(107, range(10), 450) + make_games(107, range(10, 15), 700)
    scored = alternates.alternate_account_detection(history(spark, *rows))
    flagged = scored.where(col("verdict") != alternates.ORDINARY)
    assert values(flagged, "account_id", "verdict") == [
        (101, alternates.UNPROVEN),
        (102, alternates.BORROWED),
        (105, alternates.NEW),
        (106, alternates.NEW),
    ]


def test_skill_estimate_uses_correlated_teammate_and_hero_pool_features(spark):
    rng, rows = random.Random(1), []

    def add_games(account, days, skills, with_veteran, is_specialist):
        for day, skill in zip(days, skills):
            match = {"match_id": -len(rows)}
            hero = 1 + (account if is_specialist else day) % 5
            rows.extend(games_of(rng, account, [day], skill, hero, **match))
            teammate = 10**6 if with_veteran else 10**6 + 1 + len(rows)
            rows.extend(
                games_of(rng, teammate, [day], 500, hero, player_slot=1, **match)
            )

    # Recent metrics carry no signal here, so only teammates and hero pool can predict skill.
    feature_combinations = list(product([False, True], repeat=2))
    for account in range(80):
        flags = feature_combinations[account % 4]
        add_games(account, range(10), [400 + 100 * sum(flags)] * 5 + [500] * 5, *flags)
    for account, flags in enumerate(feature_combinations, start=100):
        add_games(account, range(20, 25), [500] * 5, *flags)
    scored = alternates.alternate_account_detection(history(spark, *rows)).where(
        "is_new"
    )
    neither, pool_only, teammate_only, both = (
        skill for _, skill in values(scored, "account_id", "apparent_skill")
    )
    assert (
        neither + 1 < min(pool_only, teammate_only)
        and max(pool_only, teammate_only) + 1 < both
    )


@pytest.mark.parametrize("days", [5, 10])
def test_suspicion_is_null_only_without_established_accounts(spark, days):
    rng = random.Random(1)
    rows = [
        row
        for account in range(4)
        for row in games_of(rng, account, range(days), 90 * account)
    ]
    scored = alternates.alternate_account_detection(history(spark, *rows))
    assert [value is None for (value,) in values(scored, "suspicion")] == [
        days == 5
    ] * 4


def test_suspicion_agrees_with_moderator_labels(spark, large_tables):
    event_dfs = [
        spark.read.parquet(f"{large_tables}/{name}_events.parquet")
        for name in ("player", "recent")
    ]
    scored = alternates.alternate_account_detection(
        current_rosters(event_dfs[0].union(event_dfs[1]))
    )
    reviews = spark.read.parquet(f"{large_tables}/account_reviews.parquet")
    reviewed = reviews.join(
        scored.select("account_id", "suspicion").dropna(), "account_id"
    )
    positive_scores, negative_scores = (
        np.ravel(values(reviewed.where(col("verdict").isin(verdicts)), "suspicion"))
        for verdicts in (["alternate", "borrowed"], ["cleared"])
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.7
