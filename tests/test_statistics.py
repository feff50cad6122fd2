"""Check four synthetic matches against hand-computed results, from documents to dashboard."""

import pytest
from pyspark.sql.functions import lit, regexp_extract

from matchlog import schemas
from matchlog.operators import dashboard, rankings, stats
from matchlog.operators.flatten import flatten_matches
from matchlog.operators.latest import get_latest_events
from matchlog.operators.log_lines import format_log_lines
from tests.rows import at, make_df, heroes, history, values


def player(slot, hero_id, account_id, name, kda_values=()):
    identity = {
        "player_slot": slot,
        "hero_id": hero_id,
        "account_id": account_id,
        "personaname": name,
    }
    return identity | dict(zip(stats.KDA_COMPONENTS, kda_values))


def match(match_id, duration, radiant_win, score, *players):
    header = {"match_id": match_id, "duration": duration, "radiant_win": radiant_win}
    return header | {
        "radiant_score": score[0],
        "dire_score": score[1],
        "players": list(players),
    }


MATCHES = [
    match(
        100,
        1800,
        True,
        (30, 20),
        player(0, 1, 11, "ann", (10, 2, 5)),
        player(128, 2, None, None, (1, 8, 0)),
        player(129, 0, 13, "cy", (0, 0, 0)),
    ),
    match(
        101,
        2400,
        False,
        (15, 40),
        player(0, 1, 11, "ann", (3, 0, 4)),
        player(128, 999, None, "", (2, 3, 5)),
        player(129, 2, 12, "bo"),
    ),
    match(102, 600, None, (5, 5), player(0, 1, 11, "ann2", (4, 4, 4))),
    match(103, 900, True, (1, 1)),
]


@pytest.fixture(scope="module")
def events(spark):
    documents = make_df(spark, schemas.MATCH, MATCHES)
    flattened = flatten_matches(documents, heroes(spark), lit(at()))
    with_ids = flattened.selectExpr(
        "match_id * 1000 + player_slot AS event_id", "1L AS run_id", "*"
    )
    return spark.createDataFrame(with_ids.toArrow())


def test_flatten_matches(events):
    columns = (
        "match_id",
        "player_slot",
        "player_name",
        "hero_name",
        "team",
        "result",
        "kda",
    )
    assert values(events, *columns) == [
        (100, 0, "ann", "Alpha", "Radiant", "WIN", 7.5),
        (100, 128, "Anonymous", "Beta", "Dire", "LOSS", 0.12),
        (101, 0, "ann", "Alpha", "Radiant", "LOSS", 7.0),
        (101, 128, "Anonymous", "Unknown Hero (999)", "Dire", "WIN", 2.33),
        (101, 129, "bo", "Beta", "Dire", "WIN", 0.0),
        (102, 0, "ann2", "Alpha", "Radiant", "UNKNOWN", 2.0),
    ]


def test_hero_stats(events):
    columns = (
        "hero_id",
        "total_picks",
        "total_wins",
        "win_rate",
        "avg_kills",
        "avg_kda",
    )
    assert values(stats.hero_stats(events), *columns) == [
        (1, 3, 1, 33.33, 5.67, 5.5),
        (2, 2, 1, 50.0, 0.5, 0.06),
        (999, 1, 1, 100.0, 2.0, 2.33),
    ]


def test_player_performance_merges_anonymous_players_and_splits_renamed_accounts(
    events,
):
    columns = (*stats.PLAYER_KEY, "games_played", "total_kills", "avg_kda")
    assert values(stats.player_performance(events), *columns) == [
        (None, "Anonymous", 2, 3, 1.23),
        (11, "ann", 2, 13, 7.25),
        (11, "ann2", 1, 4, 2.0),
        (12, "bo", 1, 0, 0.0),
    ]


def test_match_stats(spark, events):
    assert values(stats.match_trends(events)) == [
        (3, 1600.0, 1, 1, 16.67, 21.67, 2400, 600)
    ]
    assert values(stats.avg_event_duration(events)) == [(1900.0,)]
    assert values(
        stats.run_summary(make_df(spark, schemas.MATCH, MATCHES), events)
    ) == [(4, 6, 3, 4)]


def test_duplicates_count_in_stats_but_not_in_latest_events(events):
    with_duplicates = events.unionByName(events.filter("match_id = 100"))
    assert values(stats.hero_stats(with_duplicates), "hero_id", "total_picks")[0] == (
        1,
        4,
    )
    assert get_latest_events(with_duplicates).count() == 6


def test_leaderboard(events):
    leaderboard = rankings.hero_leaderboard(stats.hero_run_stats(events), k=2)
    assert values(leaderboard, "place", "hero_name", "win_pct", "kda_line") == [
        (1, "Alpha", "33.3%", "5.7/2.0/4.3"),
        (2, "Beta", "50.0%", "0.5/4.0/0.0"),
    ]


def test_log_line_format(events):
    assert format_log_lines(events).orderBy("event_id").first().line == (
        "2025-03-03T00:00:00+00:00 | MATCH_END | match_id=100 | hero=Alpha | player=ann"
        " | team=Radiant | kills=10 | deaths=2 | assists=5 | kda=7.5 | gpm=0 | xpm=0"
        " | result=WIN | duration=1800s"
    )


def test_log_line_kda_format(spark):
    expected = {
        7: "7.0",
        0.125: "0.13",
        2.675: "2.67",
        0.002: "0.0",
        2.5e7: "25000000.0",
    }
    lines = format_log_lines(history(spark, *[{"kda": kda} for kda in expected]))
    extracted = lines.withColumn("shown", regexp_extract("line", r"kda=(\S+)", 1))
    assert dict(values(extracted, "kda", "shown")) == expected


def test_pick_share_is_relative_to_top_n_total(events):
    assert values(dashboard.hero_pick_share(events, n=2)) == [
        (1, "Alpha", 3, 0.6),
        (2, "Beta", 2, 0.4),
    ]


def test_dashboard_filter_applies_to_every_panel(events):
    panels = dashboard.dashboard(events, at(), at(days=1), team="Dire", hero_id=[1, 2])
    assert values(panels, "panel", "parent", "term", "events") == [
        ("hero", "", "Beta", 2),
        ("team", "", "Dire", 2),
        ("team_result", "Dire", "LOSS", 1),
        ("team_result", "Dire", "WIN", 1),
    ]
    assert dashboard.dashboard(events, end=at()).isEmpty()


def test_run_stats_sum_kda_before_dividing(spark):
    # 10.11 / 6 is just below 1.685 in double precision, while 1011 / 600 is just above.
    events = history(spark, {"kda": 10.11}, *[{"kda": 0.0}] * 5)
    assert values(stats.hero_run_stats(events), "avg_kda") == [(1.68,)]
