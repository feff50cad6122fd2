"""Test the text utilities, checking vectorised tokenisation against regular expressions."""

import re

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from matchlog.llm.arrays import to_list_array
from matchlog.llm.frames import rechunk_batches, to_valid_utf8
from matchlog.llm.sampling import with_text_metadata, sample_texts
from matchlog.llm.text import ROW_BYTES, split_terms, split_words
from tests.llm.corpora import random_text

TEXTS = st.lists(
    st.none() | st.text("aAbZ@[é É\t\n\x0b\x1f\x00.,1日🙂 ", max_size=30), max_size=8
)


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    assert to_list_array(words.strings(), words.bounds).to_pylist() == expected
    word_hash_pairs = set(zip(words.strings().to_pylist(), words.hashes().tolist()))
    assert (
        len(word_hash_pairs) == len(dict(word_hash_pairs)) == len(set(words.hashes()))
    )


@given(TEXTS)
def test_term_offsets_are_in_code_points(texts):
    terms = split_terms(pa.array(texts, pa.string()))
    offsets = terms.text_bounds[terms.owners]
    actual = list(zip(terms.owners, terms.starts - offsets, terms.ends - offsets))
    matches = (
        (row, regex.finditer(r"[\pL\pM\pN]+", text or ""))
        for row, text in enumerate(texts)
    )
    assert actual == [
        (row, *match.span()) for row, row_matches in matches for match in row_matches
    ]


def test_rechunking_preserves_rows_and_order():
    texts = [random_text(seed, seed % 40) for seed in range(300)]
    batches = pa.table({"text": texts}).to_batches(17)
    chunks = list(rechunk_batches(batches, 5000))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert len(chunks) < len(batches) and max(chunk.nbytes for chunk in chunks) < 5000


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert invalid_df.select(to_valid_utf8()).first()[0] == "a�b"


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [
        (random_text(seed, 50), "common" if seed % 10 else "rare")
        for seed in range(1000)
    ]
    rows += [(random_text(0, 50), "rare")] * 500 + [
        ("x" * 50_000, "rare"),
        ("unlabelled", None),
    ]
    documents_df = spark.createDataFrame(rows, "text string, label string")
    sample = sample_texts(
        documents_df, with_text_metadata(documents_df, "label"), 30_000
    )
    texts = sample.texts.to_pylist()
    assert 25_000 < sum(len(text) + ROW_BYTES for text in texts) <= 30_000
    assert len(set(texts)) == len(texts) and np.ptp(np.bincount(sample.labels)) <= 2
    assert (sample.classes, list(sample.class_sizes)) == (
        ["common", "rare"],
        [900, 101],
    )
