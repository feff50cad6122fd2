"""Test PII detection: identifiers by pattern matching, and other terms by disclosure risk.

All names, addresses and numbers here are synthetic test data.
"""

import hashlib
import math
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from matchlog.llm.identifiers import find_identifiers
from matchlog.llm.privacy import (
    DisclosureConfig,
    disclosures,
    find_personal_data,
    sanitise,
)
from matchlog.llm.queries import personal_data
from tests.llm.corpora import (
    make_corpus_df,
    sorted_rows,
    edge_case_rows,
    random_text,
    read_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- (é🙂_0",
    "a@b.c",
    "255",
    "256",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 (555)",
    "0100",
]


def reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in match[0] if char.isdigit()]
            luhn_sum = sum(digits[::-2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def make_pii_corpus():
    """Build rows with two names correlated with an email, an unrelated word, and duplicate texts."""

    def make_filler(seed):
        return random_text(seed, 12, vocabulary=50)

    rows = [
        (n, f"{make_filler(n)} Ask Quillon Zyx: qz@example.org {make_filler(-n)}")
        for n in range(100, 120)
    ]
    rows += [(n, f"{make_filler(n)} ask quietly") for n in range(200, 260)]
    rows += [(n, "Wendeline answers on 10.0.0.7") for n in range(300, 319)]
    return [*rows, (400, "🙂 I met QUILLON, and Zyx.")]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=2000)
def test_identifiers_equal_validated_regex_matches(text):
    (spans,) = find_identifiers(pa.array([text])).to_pylist()
    assert [tuple(span.values()) for span in spans] == list(reference_spans(text))


def test_long_runs_take_linear_time():
    texts = ["a" * 500_000 + " @", "7" * 500_000, "0" * 9000 + "1.2.3.4"]
    assert [len(spans) for spans in find_identifiers(pa.array(texts))] == [0, 0, 1]


def test_disclosure_is_pointwise_mutual_information(spark):
    actual = disclosures(make_corpus_df(spark, make_pii_corpus())).collect()
    assert [row.information for row in actual] == pytest.approx(
        [math.log2(100 / 20)] * len(actual)
    )
    assert min(row.disclosed for row in actual) == pytest.approx(
        math.log2(100 * 20 / (20 * 21))
    )


def test_quasi_identifiers_are_sanitised_even_when_entity_is_absent(spark):
    rows = (
        make_pii_corpus()
        + edge_case_rows()
        + [(500, "+1 10.20.30.40 or 4111-1111-1111-1111")] * 2
    )
    documents_df = make_corpus_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    sanitised_df = sanitise(documents_df)
    assert sanitised_df.dtypes == documents_df.dtypes
    assert sanitised_df.filter("NOT n_chars <=> length(text)").isEmpty()

    def apply_expected_redactions(text):
        for old, new in [
            ("Quillon Zyx: qz@example.org", "Qu* [REMOVED]: [EMAIL]"),
            ("QUILLON, and Zyx", "QU*, and [REMOVED]"),
            ("10.0.0.7", "[IP]"),
            ("+1 10.20.30.40 or 4111-1111-1111-1111", "[PHONE] or [CARD]"),
        ]:
            text = text and text.replace(old, new)
        return text

    assert sorted_rows(sanitised_df.select("doc_id", "text")) == sorted_rows(
        (doc_id, apply_expected_redactions(text)) for doc_id, text in rows
    )


def test_identifier_part_is_redacted_only_when_correlated_with_identifier(spark):
    redactions = {
        "Vexmoor wrote from ann.vexmoor@example.org": "Ve* wrote from [EMAIL]",
        f"qz@example.org {random_text(1, 50)} says QZ": f"[EMAIL] {random_text(1, 50)} says [REMOVED]",
        "Tillby is tillby@example.org, for example": "Tillby is [EMAIL], for example",
    }
    non_pii_texts = [
        "a very long road to Tillby",
        *(f"example {random_text(n, 5)}" for n in range(100)),
    ]
    texts = [*redactions] * 20 + non_pii_texts
    sanitised_df = sanitise(make_corpus_df(spark, list(enumerate(texts))))
    assert sorted(sanitised_df.select("doc_id", "text").collect()) == [
        (doc_id, redactions.get(text, text)) for doc_id, text in enumerate(texts)
    ]


def test_configured_name_is_treated_as_identifier(spark):
    rows = [
        (n, f"{random_text(n, 3, vocabulary=5)} blue fever, on zyxatol")
        for n in range(20)
    ]
    rows += [
        (n, f"{random_text(n, 3, vocabulary=5)} on blue, no fever")
        for n in range(20, 80)
    ]
    documents_df = make_corpus_df(
        spark, [*rows, (-1, "Zyxatol for BLUE FEVER"), (-2, "took zyxatol")]
    )
    sanitised_df = sanitise(
        documents_df, DisclosureConfig(names=("blue fever",))
    ).filter("doc_id < 0")
    assert sorted_rows(sanitised_df.select("text")) == [
        ("[REMOVED] for [NAME]",),
        ("took [REMOVED]",),
    ]


def test_spans_use_code_point_offsets_and_are_empty_for_edge_cases(spark):
    actual = find_personal_data(
        make_corpus_df(spark, make_pii_corpus() + edge_case_rows())
    ).collect()
    assert dict(actual)[400] == [("term", 8, 15, True), ("term", 21, 24, False)]
    assert sum(not row.spans for row in actual) == 60 + len(edge_case_rows())


def test_empty_input_returns_empty_result(spark):
    assert (
        find_personal_data(make_corpus_df(spark, [])).isEmpty()
        and sanitise(make_corpus_df(spark, [])).isEmpty()
    )


def test_query_reports_identifier_spans_hashes_and_counts(spark, sample_tables):
    texts = dict(read_rows(sample_tables, "documents", "doc_id", "text"))
    rows = personal_data(spark, sample_tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = list(reference_spans(texts[row.doc_id]))
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.spans.startswith(formatted_spans)
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERNS
        )
