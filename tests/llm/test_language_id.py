"""Test the language classifier's held-out accuracy, sparsity and calibration."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from matchlog.llm.language_id import (
    fit_temperature,
    identify_languages,
    train_language_id,
)
from matchlog.llm.queries import languages
from tests.llm.corpora import make_corpus_df, edge_case_rows, random_text, read_rows

LATIN_TO_GREEK = str.maketrans("aeioulmnst", "αειουλμνστ")


@pytest.fixture(scope="module")
def bilingual(spark):
    rows = [(random_text(seed, 30), "latin") for seed in range(40)]
    rows += [
        (random_text(seed, 30).translate(LATIN_TO_GREEK), "greek")
        for seed in range(40, 60)
    ]
    rows += [(None, "latin"), ("", "greek"), ("unlabelled", None), rows[0]]
    return spark.createDataFrame(rows, "text string, lang string")


def test_held_out_accuracy_and_calibration(spark, sample_tables):
    true_labels = dict(read_rows(sample_tables, "documents", "doc_id", "lang"))
    rows = languages(spark, sample_tables).filter("held_out").collect()
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows])
    assert accuracy > 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.02)


def test_edge_cases_get_known_language_unless_text_has_no_letters(spark, bilingual):
    rows = edge_case_rows() + [
        (20, random_text(99, 3).translate(LATIN_TO_GREEK).upper())
    ]
    predictions = identify_languages(
        make_corpus_df(spark, rows), train_language_id(bilingual)
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {by_id[doc_id][1:] for doc_id in (1, 2, 3, -(2**63))} == {("und", 0)}
    assert [by_id[doc_id].language for doc_id in (6, 9, 20)] == [
        "latin",
        "latin",
        "greek",
    ]
    assert by_id[7].language in ("latin", "greek")


def test_l1_penalty_makes_model_sparse(bilingual):
    dense_size, sparse_size = (
        len(train_language_id(bilingual, l1=l1).weights) for l1 in (0, 0.1)
    )
    assert 0 < sparse_size < dense_size / 10


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_language_is_undetermined_without_training_data(spark):
    documents_df = make_corpus_df(spark, [(1, "words")]).withColumn("lang", lit(None))
    for train_df in (documents_df, documents_df.limit(0)):
        model = train_language_id(train_df)
        assert identify_languages(documents_df, model).collect() == [(1, "und", 0)]
        assert identify_languages(documents_df.limit(0), model).isEmpty()
