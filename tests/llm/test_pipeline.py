"""Test end to end that the tokenised output reflects every stage and retains clean documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matchlog.llm.pieces import compile_model, decode_documents
from tests.llm.corpora import make_corpus_df, edge_case_rows, random_text, read_rows


def write_tables(source_dir, target_dir, transform_documents):
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            transform_documents(table) if name == "documents" else table,
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def test_pipeline_filters_and_redacts_injected_documents(
    spark, sample_tables, tmp_path
):
    (benchmark_text,) = read_rows(sample_tables, "benchmark", "text")[0]
    # The insults and the email address are synthetic test data.
    injected_docs = {
        -7: random_text(1, 300),
        -6: random_text(1, 300).upper(),
        -5: f"{random_text(1, 300)} more",
        -4: f"{random_text(2, 40)} you stupid idiot. What a pathetic loser.",
        -3: f"{random_text(3, 500)} {benchmark_text} {random_text(4, 500)}",
        -2: f"{random_text(5, 40)} write to someone@example.org",
    }

    def inject_documents(table):
        rows = [
            {"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()
        ]
        return pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])

    tokens_df = corpus_pipeline.run_pipeline(
        spark, write_tables(sample_tables, tmp_path, inject_documents)
    )
    texts = dict(decode_documents(tokens_df, compile_model()).collect())
    assert {doc_id: text for doc_id, text in texts.items() if doc_id < 0} == {
        -7: injected_docs[-7],
        -2: f"{random_text(5, 40)} write to [EMAIL]",
    }
    assert 700 < len(texts) < 900


def test_intermediate_stages_preserve_schema_on_edge_cases(
    spark, tiny_tables, tmp_path
):
    documents_df = make_corpus_df(spark, edge_case_rows())
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        stage(spark, documents_df, tiny_tables).write.parquet(f"{tmp_path}/{name}")
        documents_df = spark.read.parquet(f"{tmp_path}/{name}")
    assert (
        documents_df.columns == ["doc_id", "token_ids", "n_tokens"]
        and documents_df.count() == 12
    )


@pytest.mark.parametrize("rows", [0, 1])
def test_pipeline_handles_empty_or_single_row_corpus(
    spark, tiny_tables, tmp_path, rows
):
    data_dir = write_tables(tiny_tables, tmp_path, lambda table: table[:rows])
    assert corpus_pipeline.run_pipeline(spark, data_dir).count() <= rows
