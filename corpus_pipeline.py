"""Preprocessing pipeline that converts raw documents into training tokens.

Drops toxic, near-duplicate and benchmark-contaminated documents, then redacts PII and tokenizes the
rest. Each stage takes the Spark session, the previous stage's output and the input table directory.

Null and empty texts are treated as non-toxic and as near duplicates of each other, so one is kept
and produces no tokens. Duplicate rows are deduplicated, and texts are evaluated without truncation.
All stages except the last pass extra columns through, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from matchlog.llm.corpus import Corpus
from matchlog.llm.decontamination import drop_contaminated
from matchlog.llm.frames import materialize_stage
from matchlog.llm.pieces import compile_model, encode_documents
from matchlog.llm.privacy import sanitise
from matchlog.llm.queries import CLASSIFIER_FOLDS
from matchlog.llm.sampling import held_out
from matchlog.llm.simhash import drop_near_duplicates
from matchlog.llm.toxicity import drop_toxic, train_toxicity
from matchlog.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using the same model that the toxicity query evaluates."""
    corpus = Corpus(spark, sf_dir)
    train_labels = corpus.labels().filter(~held_out(CLASSIFIER_FOLDS))
    return drop_toxic(docs, train_toxicity(corpus.documents(), train_labels))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that disclose them."""
    return sanitise(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token IDs."""
    return encode_documents(docs, compile_model())


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_leaks),
    ("pii", without_personal_data),
    ("sentencepiece", as_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = materialize_stage(stage(spark, docs, sf_dir), name, replaces=docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    args = parser.parse_args()
    run_pipeline(build_session("corpus-pipeline"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
