"""Test the containment search against a brute-force comparison of all items and documents."""

import pytest
import regex

from matchlog.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_leaks,
)
from matchlog.llm.definitions import BENCHMARK_LEAKS_SQL
from matchlog.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    run_reference_sql,
    make_corpus_df,
    sorted_rows,
    edge_case_rows,
    random_text,
)


def shingles(text):
    terms = regex.findall(r"[\pL\pM\pN]+", (text or "").lower())
    return {tuple(terms[i : i + 5]) for i in range(max(len(terms) - 4, bool(terms)))}


def brute_force_overlaps(rows, items):
    shingled_items = [(item_id, shingles(text)) for item_id, text in set(items)]
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for item_id, item_shingles in shingled_items
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= 0.8
    ]


def make_contaminated_corpus():
    """Build items of varying length and documents with reformatted, truncated or split copies."""
    items = [
        (item_id, random_text(1000 + item_id, 5 + item_id * item_id // 9))
        for item_id in range(60)
    ]
    rows = []
    for item_id, item_text in items:
        words, filler = item_text.split(), random_text(item_id, 20 * item_id)
        midpoint = len(words) // 2
        threshold_length = round(0.8 * (len(words) - 4)) + 4
        variants = [
            item_text.upper().replace(" ", ",\n"),
            " ".join(words[:threshold_length]),
            " ".join(words[: threshold_length - 2]),
            " ".join([*words[midpoint:], random_text(item_id, 300), *words[:midpoint]]),
        ]
        rows += [
            (100 + len(rows) + i, f"{filler} {variant} {filler}")
            for i, variant in enumerate(variants)
        ]
    edge_case_items = [
        (70, None),
        (71, " "),
        (72, "One!"),
        (73, "la " * 9),
        (None, random_text(3, 50)),
        items[9],
    ]
    return rows + edge_case_rows(), items + edge_case_items


@pytest.mark.parametrize(
    "rule", [ContainmentConfig(), ContainmentConfig(block_bytes=20_000)]
)
def test_decontamination_matches_brute_force(spark, rule):
    rows, items = make_contaminated_corpus()
    documents_df = make_corpus_df(spark, rows)
    benchmark_df = make_corpus_df(spark, items).drop("item_id")
    benchmark_df = benchmark_df.withColumnRenamed("doc_id", "item_id")
    expected = brute_force_overlaps(rows, items)
    assert 130 < len(expected) < 200
    assert sorted_rows(find_leaks(documents_df, benchmark_df, rule)) == sorted_rows(
        expected
    )

    clean_df = drop_contaminated(documents_df, benchmark_df, rule)
    expected_clean = [row for row in rows if not brute_force_overlaps([row], items)]
    assert clean_df.columns == documents_df.columns
    assert sorted_rows(clean_df.select("doc_id", "text")) == sorted_rows(expected_clean)


@pytest.mark.parametrize("search", [find_leaks, drop_contaminated])
def test_plan_has_single_udf_evaluation_with_multiple_blocks(spark, capsys, search):
    documents_df = make_corpus_df(
        spark, [(doc_id, random_text(doc_id, 20)) for doc_id in range(6)]
    )
    benchmark_df = documents_df.selectExpr("doc_id AS item_id", "text")
    search(documents_df, benchmark_df, ContainmentConfig(block_bytes=400)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_tables(spark):
    documents_df = make_corpus_df(spark, [(1, "some words")])
    benchmark_df = documents_df.selectExpr("doc_id AS item_id", "text")
    assert find_leaks(documents_df.limit(0), benchmark_df).isEmpty()
    assert find_leaks(make_corpus_df(spark, [(1, None)]), benchmark_df).isEmpty()
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == 1


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_reference_sql(BENCHMARK_LEAKS_SQL, sample_tables)
    assert expected and sorted_rows(benchmark_leaks(spark, sample_tables)) == expected
