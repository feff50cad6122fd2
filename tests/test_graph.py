"""Tests for the iterative graph algorithms against brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from matchlog.graph import strength
from matchlog.graph.dominance import player_dominance_rank
from matchlog.graph.skill import player_skill_ratings
from matchlog.graph.strength import fit_strengths, hero_strength_ratings
from matchlog.graph.teammates import teammate_communities, teammate_components
from matchlog.schemas import LONG, struct
from matchlog.sources.landing import Landing
from matchlog.sources.scratch import materialize
from tests.rows import make_df, history, records, values


def links(spark, edges):
    symmetric_edges = [(a, b, w) for a, b, w in edges] + [
        (b, a, w) for a, b, w in edges
    ]
    schema = struct(source=LONG, target=LONG, weight=LONG)
    return make_df(
        spark, schema, [dict(zip(schema.names, edge)) for edge in symmetric_edges]
    )


def make_head_to_head_matches(spark, entity_col, outcomes):
    """Build the player events for one match per (winner, loser) pair."""
    rows = [
        {
            "match_id": -100 - match_index,
            "player_slot": slot,
            entity_col: entity_id,
            "result": result,
        }
        for match_index, pair in enumerate(outcomes)
        for slot, entity_id, result in zip((0, 128), pair, ("WIN", "LOSS"))
    ]
    return history(spark, *rows)


def group_by_match(events):
    events_by_match = defaultdict(list)
    for event in records(events):
        events_by_match[event["match_id"]].append(event)
    return list(events_by_match.values())


def count_defeats(events, entity_col, excluded_ids):
    def get_ids_with_result(rows, result):
        return {
            row[entity_col] for row in rows if row["result"] == result
        } - excluded_ids

    return Counter(
        (loser, winner)
        for rows in group_by_match(events)
        for loser in get_ids_with_result(rows, "LOSS")
        for winner in get_ids_with_result(rows, "WIN") - {loser}
    )


def test_connected_components_span_long_paths(spark):
    chain = [(a, b, 3) for a, b in pairwise(range(-20, 180))]
    star = [(1000, leaf, 3) for leaf in range(900, 950)]
    components = teammate_components(links(spark, [*chain, *star, (5000, 5001, 3)]))
    assert Counter(values(components, "component_id", "component_size")) == {
        (-20, 200): 200,
        (900, 51): 51,
        (5000, 2): 2,
    }


def test_bridge_account_does_not_merge_communities(spark):
    clique_edges = [
        (1, 2, 9),
        (2, 3, 9),
        (1, 3, 9),
        (11, 12, 9),
        (12, 13, 9),
        (11, 13, 9),
    ]
    result_df = teammate_communities(
        links(spark, [*clique_edges, (99, 3, 3), (99, 13, 3)])
    )
    communities = dict(values(result_df, "account_id", "community_id"))
    assert communities == {1: 1, 2: 1, 3: 1, 99: 1, 11: 11, 12: 11, 13: 11}


@pytest.mark.parametrize("crowd", [1000, 7])
def test_dominance_converges_to_pagerank_fixed_point(
    spark, unruly_tables, hot_keys, crowd
):
    # 71 never lost, 72 never won, and 73 and 74 lost only to each other.
    edge_cases = make_head_to_head_matches(
        spark, "account_id", [(71, 9), (9, 72), (73, 9), (73, 74), (74, 73)]
    )
    events = Landing(spark, unruly_tables).current_events().unionByName(edge_cases)
    edges = count_defeats(events, "account_id", {None})
    losses = Counter(loser for loser, _ in edges.elements())
    scores = {account: 1.0 for edge in edges for account in edge}
    for _ in range(200):
        dangling_share = sum(
            score for account, score in scores.items() if not losses[account]
        ) / len(scores)
        inflow = Counter()
        for (loser, winner), weight in edges.items():
            inflow[winner] += scores[loser] * weight / losses[loser]
        scores = {
            account: 0.15 + 0.85 * (inflow[account] + dangling_share)
            for account in scores
        }

    ranked = player_dominance_rank(events, crowd=crowd).collect()
    assert {row.account_id: row.score for row in ranked} == pytest.approx(
        scores, rel=1e-8
    )
    for row in ranked:
        assert row.beaten == sum(winner == row.account_id for _, winner in edges)
        assert row.beaten_by == sum(loser == row.account_id for loser, _ in edges)


def test_hero_strengths_satisfy_bradley_terry_equations(spark, unruly_tables):
    one_sided_matches = make_head_to_head_matches(
        spark, "hero_id", [(201, 202)] * 300 + [(202, 203)] * 300
    )
    events = (
        Landing(spark, unruly_tables).current_events().unionByName(one_sided_matches)
    )
    outcomes = count_defeats(events, "hero_id", {None, 0})
    ratings = {row.hero_id: row for row in hero_strength_ratings(events).collect()}
    assert ratings.keys() == {hero for pair in outcomes for hero in pair}
    for hero, row in ratings.items():
        assert row.wins == sum(
            n for (_, winner), n in outcomes.items() if winner == hero
        )
        assert row.losses == sum(
            n for (loser, _), n in outcomes.items() if loser == hero
        )
        expected_wins = 2 * row.strength / (row.strength + 1) + sum(
            n * row.strength / sum(ratings[hero_id].strength for hero_id in pair)
            for pair, n in outcomes.items()
            if hero in pair
        )
        assert expected_wins == pytest.approx(row.wins + 1, rel=1e-10)


def test_fit_strengths_converges_in_under_40_passes_for_1100_heroes(spark):
    rng = np.random.default_rng(1)
    heroes = np.arange(1100, dtype=np.int32)
    true_strengths = np.exp(rng.normal(0, 0.5, len(heroes)))
    popularity = 1 / (heroes + 5.0)
    counts = rng.poisson(
        2e5
        * np.outer(popularity, popularity)
        * true_strengths
        / np.add.outer(true_strengths, true_strengths)
    )
    np.fill_diagonal(counts, 0)
    loser, winner = np.nonzero(counts)
    edges = pa.table(
        {
            "source": heroes[loser],
            "target": heroes[winner],
            "weight": counts[counts > 0],
        }
    )
    fitted, passes = fit_strengths(
        materialize(spark.createDataFrame(edges), "pairs"), heroes
    )
    expected_wins = 2 * fitted / (fitted + 1) + fitted * (
        (counts + counts.T) / np.add.outer(fitted, fitted)
    ).sum(0)
    assert expected_wins == pytest.approx(counts.sum(axis=0) + 1, rel=1e-9)
    assert passes < 40


def test_raises_when_strengths_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(strength, "_MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError):
        hero_strength_ratings(make_head_to_head_matches(spark, "hero_id", [(1, 2)] * 9))


def test_skill_ratings_match_weekly_elo_reference(spark, unruly_tables):
    events = Landing(spark, unruly_tables).current_events()
    rated_matches = []
    for rows in group_by_match(events):
        latest = max(rows, key=lambda row: row["event_id"])
        radiant = [row["account_id"] for row in rows if row["player_slot"] < 128]
        dire = [row["account_id"] for row in rows if row["player_slot"] >= 128]
        if (
            latest["timestamp"]
            and latest["radiant_win"] is not None
            and radiant
            and dire
        ):
            teams = (radiant, dire) if latest["radiant_win"] else (dire, radiant)
            rated_matches.append((latest["timestamp"].isocalendar()[:2], *teams))

    ratings, games, wins = {}, Counter(), Counter()
    for _, week_matches in groupby(
        sorted(rated_matches, key=lambda match: match[0]), key=lambda match: match[0]
    ):
        residuals_by_account = defaultdict(list)
        for _, winners, losers in week_matches:
            winner_avg, loser_avg = (
                mean(ratings.get(a, 1500) for a in team) for team in (winners, losers)
            )
            residual = 1 - 1 / (1 + 10 ** ((loser_avg - winner_avg) / 400))
            for team, sign in ((winners, 1), (losers, -1)):
                for account in team:
                    residuals_by_account[account].append(sign * residual)
            games.update(winners + losers)
            wins.update(winners)
        residuals_by_account.pop(None, None)
        for account, residuals in residuals_by_account.items():
            ratings[account] = ratings.get(account, 1500) + 32 * sum(residuals) / max(
                1, len(residuals) / 10
            )

    assert values(player_skill_ratings(events)) == [
        (account, games[account], wins[account], pytest.approx(rating, rel=1e-12))
        for account, rating in sorted(ratings.items())
    ]
