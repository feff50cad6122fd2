"""Test the physical plan properties that the design relies on."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql.functions import count

from matchlog.operators.dashboard import filter_events
from matchlog.operators.rosters import with_match_totals
from matchlog.queries import heroes, ingestion, matches, statistics
from matchlog.sources.event_log import decode_events
from matchlog.sources.landing import Landing
from matchlog.sources.serving import upsert_events
from tests.rows import at, history, values


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def test_top_heroes_prunes_columns_and_avoids_full_sort(spark, tiny_tables):
    report = statistics.top_heroes(spark, tiny_tables)
    assert (
        "ReadSchema: struct<result:string,hero_id:int,hero_name:string>"
        in explain_plan(report)
    )
    assert get_plan_operators(report).count("Exchange") == 1
    assert "TakeOrderedAndProject" in get_plan_operators(report)


def test_events_are_deduplicated_before_shuffle(spark, tiny_tables):
    operators = get_plan_operators(Landing(spark, tiny_tables).current_events())
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_match_level_queries_use_one_shuffle(spark, sample_tables):
    for query in (matches.match_team_summary, matches.player_match_contribution):
        assert get_plan_operators(query(spark, sample_tables)).count("Exchange") == 1


def test_skewed_match_is_deduplicated_early_and_stays_distributed(
    spark, unruly_tables, hot_keys
):
    rosters = Landing(spark, unruly_tables).current_rosters()
    operators = get_plan_operators(rosters)
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert not re.search(r"hashpartitioning\(match_id#\w+, \d", explain_plan(rosters))
    assert "Window" not in get_plan_operators(
        with_match_totals(rosters, players=count("*"))
    )


def test_multi_part_reports_scan_once(spark, tiny_tables):
    for query in (
        statistics.dashboard_job,
        heroes.hero_matchups,
        heroes.hero_weekly_movers,
    ):
        assert get_plan_operators(query(spark, tiny_tables)).count("Scan") == 1


def test_hero_name_lookup_uses_broadcast_join(spark, tiny_tables):
    assert "BroadcastHashJoin" in get_plan_operators(
        ingestion.flatten_matches(spark, tiny_tables)
    )


def test_drill_down_pushes_down_filters_and_prunes_columns(spark, tiny_tables):
    plan = explain_plan(statistics.filter_events(spark, tiny_tables))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp.*In\(game_mode", plan
    )
    assert "ReadSchema: struct<event_id:bigint,match_id:bigint,player_slot:int>" in plan


def test_serving_table_read_needs_no_shuffle_after_upserts(spark, root):
    events = history(
        spark, {"timestamp": at(days=2)}, {"timestamp": at(days=2)}, {"match_id": 1}
    )
    for batch_filter in ("event_id < 3", "event_id = 3"):
        table = upsert_events(events.filter(batch_filter), root)
    result = filter_events(table.read(), at(days=1))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp", explain_plan(result)
    )
    assert "Exchange" not in get_plan_operators(result) and values(
        result, "match_id"
    ) == [(2,)]


def test_filtering_decoded_events_parses_each_message_once(spark, tiny_tables):
    events = decode_events(Landing(spark, tiny_tables).event_log())
    plan = explain_plan(events.filter("kills > 3 AND NOT malformed AND log_offset > 5"))
    # The first from_json parses every message; the second only runs on those the first rejects.
    assert plan.count("from_json(") == 2 and re.search(
        r"coalesce\(_fit#\d+, .*from_json\(", plan
    )
    assert "GreaterThan(log_offset,5)" in plan
