"""Predefined corpus queries. Each takes a SparkSession and a data directory, and scans all rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from matchlog.llm import pieces
from matchlog.llm.corpus import Corpus
from matchlog.llm.decontamination import find_leaks
from matchlog.llm.frames import to_valid_utf8
from matchlog.llm.identifiers import IDENTIFIER_KINDS
from matchlog.llm.language_id import identify_languages, train_language_id
from matchlog.llm.pitman_yor import score_documents
from matchlog.llm.privacy import TERM_KIND, find_personal_data
from matchlog.llm.sampling import held_out
from matchlog.llm.simhash import near_duplicate_groups
from matchlog.llm.substrings import remove_repeated_passages
from matchlog.llm.toxicity import score_toxicity, train_toxicity

CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 20% of the labels."""
    corpus = Corpus(spark, data_dir)
    is_held_out = held_out(CLASSIFIER_FOLDS)
    documents = corpus.documents()
    model = train_toxicity(documents, corpus.labels().filter(~is_held_out))
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5)").alias("predicted"),
        expr(
            "concat_ws(',', transform(sentences, s -> s.start || ':' || s.end))"
        ).alias("sentences"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each benchmark item with documents containing at least 80% of its five-word shingles."""
    corpus = Corpus(spark, data_dir)
    return find_leaks(corpus.documents(), corpus.benchmark())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(Corpus(spark, data_dir).documents())
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and a unigram baseline, with 10% held out."""
    scores = score_documents(
        Corpus(spark, data_dir).documents(), ~held_out(LANGUAGE_MODEL_FOLDS)
    )
    return scores.selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    documents = Corpus(spark, data_dir).documents()
    is_held_out = held_out(CLASSIFIER_FOLDS)
    predictions = identify_languages(
        documents, train_language_id(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the same text."""
    model = pieces.compile_model()
    texts = (
        Corpus(spark, data_dir)
        .documents()
        .select("doc_id", to_valid_utf8().alias("text"))
    )
    return texts.withColumn("token_ids", pieces.encode("text", model)).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (pieces.decode("token_ids", model) == col("text")).alias("restored"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20+ word passages, returning word counts and a digest of each remaining text."""
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, a digest of their spans, and all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", formatted)

    return find_personal_data(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(TERM_KIND)).cast("long").alias("n_terms"),
    )
