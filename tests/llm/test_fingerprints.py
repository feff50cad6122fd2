"""Test paragraph multiset fingerprints and their incremental updates."""

import re
import struct
from hashlib import shake_128

import pytest
from pyspark.sql.functions import lit

from matchlog.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    update_fingerprint,
)
from tests.llm.corpora import make_corpus_df, sorted_rows, edge_case_rows, random_text


def reference_fingerprint(text):
    hash_sums, sign_sums = [0] * 64, [0] * 256
    for paragraph in re.findall(r"[^\r\n]+", text or ""):
        digest = shake_128(paragraph.encode()).digest(288)
        hash_sums = [
            (a + b) % 2**32
            for a, b in zip(hash_sums, struct.unpack("<64I", digest[:256]))
        ]
        bits = f"{int.from_bytes(digest[256:]):0256b}"
        sign_sums = [
            (total + 2 * int(bit) - 1) % 2**16 for total, bit in zip(sign_sums, bits)
        ]
    return struct.pack("<64I256H", *hash_sums, *sign_sums)


def of(text):
    return fingerprint(lit(text))


def random_lines(start, stop):
    return "\n".join(random_text(seed, 5) for seed in range(start, stop))


def test_fingerprints_match_reference_on_edge_cases(spark):
    rows = edge_case_rows() + [(20, random_lines(0, 5000)), (21, "a\r\n\r\nb\n")]
    actual = [
        (doc_id, bytes(value))
        for doc_id, value in fingerprint_documents(
            make_corpus_df(spark, rows)
        ).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    )
    assert fingerprint_documents(make_corpus_df(spark, [])).isEmpty()


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    variants = ["c\n\nb\na", "a\nb\nc\nc", "a\nb c", "a\nb\nc" + "\nd" * 65_536]
    matches = (
        spark.range(1)
        .select(*(of("a\nb\nc") == of(variant) for variant in variants))
        .first()
    )
    assert list(matches) == [True, False, False, False]


def test_incremental_update_matches_full_recompute(spark):
    null_col = lit(None)
    removed_before_insert = update_fingerprint(
        null_col.cast("binary"), lit("b"), null_col
    )
    checks = [
        update_fingerprint(of("a\nb\nc"), lit("b"), lit("x\ny")) == of("a\nx\ny\nc"),
        update_fingerprint(of("a\nb"), lit("b\na"), null_col) == of(""),
        update_fingerprint(removed_before_insert, null_col, lit("a\nb")) == of("a"),
    ]
    assert all(spark.range(1).select(*checks).first())


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    pairs = [
        (random_lines(0, 40), random_lines(shift, shift + 40))
        for shift in (0, 4, 20, 40)
    ] + [("", ""), ("", "a")]
    similarities = (
        spark.range(1)
        .select(*(estimate_similarity(of(a), of(b)) for a, b in pairs))
        .first()
    )
    assert (similarities[0], similarities[4], similarities[5]) == (1, 1, 0)
    assert similarities[1:4] == pytest.approx((0.9, 0.5, 0), abs=0.15)
