"""Tests for sentence-level toxicity detection trained on document-level labels."""

import numpy as np
import pytest

from matchlog.llm.queries import toxicity_scores
from matchlog.llm.sampling import held_out
from matchlog.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpora import (
    make_corpus_df,
    sorted_rows,
    edge_case_rows,
    random_text,
    read_rows,
)

# Synthetic insults used as toxic tokens.
INSULTS = ("grobwick", "Grobwickery", "fizzguck")


def sentences(seed, is_toxic):
    parts = [random_text(10 * seed + i, 8, vocabulary=300) for i in range(6)]
    if is_toxic:
        parts[seed % 6] += f" {INSULTS[seed % 3]}"
    return parts


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, ". ".join(sentences(seed, seed % 5 == 0))) for seed in range(100, 500)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed, _ in rows]
    edge_case_labels = [
        (1, 0),
        (2, None),
        (None, 1),
        (9, 0),
        (9, 0),
        (11, 0),
        (11, 1),
        (999, 1),
    ]
    return train_toxicity(
        make_corpus_df(spark, rows + edge_case_rows()),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_classifies_unseen_documents_and_locates_toxic_sentence(spark, model):
    doc_sentences = {seed: sentences(seed, seed % 2) for seed in range(1000, 1060)}
    texts = {seed: "🙂 " + "!\n".join(parts) for seed, parts in doc_sentences.items()}
    for row in score_toxicity(
        make_corpus_df(spark, list(texts.items())), model
    ).collect():
        assert (row.score >= 0.5) == row.doc_id % 2
        flagged = [texts[row.doc_id][span.start : span.end] for span in row.sentences]
        assert flagged == [doc_sentences[row.doc_id][row.doc_id % 6]] * (row.doc_id % 2)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    documents = make_corpus_df(spark, [(1, "grobby one. fizz two. three")])
    row = score_toxicity(documents, model, sentence_threshold=0).first()
    clean_prob = np.exp(-model.leak) * np.prod(
        [1 - span.score for span in row.sentences]
    )
    assert len(row.sentences) == 3 and row.score == pytest.approx(1 - clean_prob)


def test_long_documents_cause_no_false_negatives_or_false_positives(spark, model):
    long_text = "Zyx wvz. " * 100_000
    documents = make_corpus_df(spark, [(1, long_text), (2, long_text + "fizzguck")])
    assert [row.doc_id for row in drop_toxic(documents, model).collect()] == [1]


def test_edge_case_rows_are_scored_and_pass_through_unchanged(spark, model):
    documents = make_corpus_df(spark, edge_case_rows())
    scores = score_toxicity(documents, model).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= row.score < 0.5 for row in scores
    )
    assert sorted_rows(drop_toxic(documents, model)) == sorted_rows(documents)


@pytest.mark.parametrize("labels", [[], [(4, 0)], [(4, 1)], [(1, 1), (3, 1), (2, 0)]])
def test_training_succeeds_with_few_or_no_labels(spark, labels):
    documents = make_corpus_df(spark, edge_case_rows()[:5])
    scores = score_toxicity(
        documents, train_toxicity(documents, make_labels_df(spark, labels))
    )
    assert all(0 <= row.score <= 1 and not row.sentences for row in scores.collect())


def test_empty_input_returns_empty_result(spark):
    empty_df = make_corpus_df(spark, [])
    assert score_toxicity(
        empty_df, train_toxicity(empty_df, make_labels_df(spark, [(1, 1)]))
    ).isEmpty()


def test_held_out_accuracy(spark, large_tables):
    labels = dict(read_rows(large_tables, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, large_tables).filter("held_out").collect()
    predicted, actual = np.array(
        [(r.predicted, labels[r.doc_id]) for r in rows if r.doc_id in labels]
    ).T
    # Allow for label noise: some texts labelled toxic are junk with no insult, and some texts
    # labelled clean contain one.
    assert (
        predicted[actual == 1].mean() > 0.85 and predicted[actual == 0].mean() < 0.005
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_tables, tmp_path):
    spark.read.parquet(f"{tiny_tables}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = spark.read.parquet(f"{tiny_tables}/labels.parquet")
    flipped = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(held_out(5).cast("int"))
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted_rows(toxicity_scores(spark, str(tmp_path))) == sorted_rows(
        toxicity_scores(spark, tiny_tables)
    )
