"""Test that Lempel-Ziv deduplication removes exactly the words covered by previously seen windows."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchlog.llm.arrays import offsets_from_sizes
from matchlog.llm.definitions import REPEATED_PASSAGES_SQL
from matchlog.llm.lempel_ziv import ReferenceBlock, find_repeated_windows
from matchlog.llm.queries import repeated_passages
from matchlog.llm.substrings import RepeatConfig, remove_repeated_passages
from tests.llm.corpora import (
    run_reference_sql,
    make_corpus_df,
    sorted_rows,
    edge_case_rows,
    random_text,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def flag_duplicate_windows(passages, window_size):
    seen = set()
    for passage in passages:
        flags = []
        for start in range(len(passage) - window_size + 1):
            window = tuple(passage[start : start + window_size])
            flags.append(window in seen)
            seen.add(window)
        yield flags


def brute_force_deduplicate(rows, window_size):
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    passages = [split_words(text) for _, text in distinct_rows]
    results = {}
    for row, words, flags in zip(
        distinct_rows, passages, flag_duplicate_windows(passages, window_size)
    ):
        removed_indices = {
            start + offset
            for start in np.flatnonzero(flags)
            for offset in range(window_size)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results[row] = (row[0], len(words), len(removed_indices), remaining_words)
    return sorted_rows(results[row] for row in rows)


def test_factorisation_is_greedy():
    block = ReferenceBlock(np.array([0, 1, 0, 1, 0, 2, 1, 0, 2, 3]))
    starts, match_lengths = block.factors(np.array([0]), np.array([9]))
    assert (list(starts), list(match_lengths)) == ([0, 1, 2, 5, 6], [0, 0, 3, 0, 3])


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=6),
    st.integers(1, 6),
)
def test_finds_repeated_windows_across_factor_boundaries(passages, window_size):
    symbols = np.array([symbol for passage in passages for symbol in passage], np.int32)
    actual = find_repeated_windows(
        symbols, offsets_from_sizes([len(passage) for passage in passages]), window_size
    )
    assert list(actual) == [
        flag
        for flags in flag_duplicate_windows(passages, window_size)
        for flag in flags
    ]


@pytest.mark.parametrize(
    "rule",
    [RepeatConfig(), RepeatConfig(lane_size=8), RepeatConfig(6, 2, lane_size=50)],
)
def test_matches_brute_force_on_edge_cases_and_shared_passages(spark, rule):
    rng = random.Random(0)
    shared_words = random_text(8, 70).split()
    rows = edge_case_rows() + [(50, random_text(9, 3000, vocabulary=2))]
    rows += [
        (50 + n, " ".join((random_text(n, n).split() * 21)[: 20 + n]))
        for n in range(1, 30)
    ]
    for seed in range(150):
        passage = " ".join(shared_words[rng.randrange(30) : rng.randrange(35, 70)])
        rows.append(
            (
                rng.randrange(100, 10**9),
                f"{random_text(seed, 9)}\n{passage}  {random_text(-seed, 9)}",
            )
        )
    results = remove_repeated_passages(make_corpus_df(spark, rows), rule).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in results
    ]
    assert sorted_rows(actual) == brute_force_deduplicate(rows, rule.window)


def test_merges_spans_and_preserves_surrounding_whitespace(spark):
    documents_df = make_corpus_df(
        spark, [(1, "a b c d"), (2, " x\ta  b c\nd y\n\nz b c d ")]
    )
    row = (
        remove_repeated_passages(documents_df, RepeatConfig(3, 2))
        .filter("doc_id = 2")
        .first()
    )
    assert (row.spans, row.text) == ([(1, 5), (7, 10)], " x\ty\n\nz ")


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(make_corpus_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_reference_sql(REPEATED_PASSAGES_SQL, sample_tables)
    assert sorted_rows(repeated_passages(spark, sample_tables)) == expected
