"""Test block-wise token counting against a sequential scan of each file."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, substring_index

from matchlog.llm.token_counts import TokenFormat, count_tokens, list_token_files
from tests.llm.corpora import sorted_rows

SEPARATOR = 0x0101


def read_in_order(filename, tokens):
    rows, doc_start = [], 0
    for offset, token in enumerate(tokens):
        if token == SEPARATOR:
            rows.append((filename, len(rows), doc_start, offset - doc_start, True))
            doc_start = offset + 1
    if doc_start < len(tokens):
        rows.append((filename, len(rows), doc_start, len(tokens) - doc_start, False))
    return rows


@pytest.mark.parametrize(
    "layout, block_tokens",
    [
        (TokenFormat(SEPARATOR), 1 << 22),
        (TokenFormat(SEPARATOR), 7),
        (TokenFormat(SEPARATOR, ">u4", header_bytes=6), 64),
    ],
)
def test_document_counts_are_merged_across_blocks(
    spark, tmp_path, layout, block_tokens
):
    files = {
        "mixed.bin": np.random.default_rng(0)
        .choice([SEPARATOR, *range(30)], 3000)
        .tolist(),
        "one long #1.bin": [5] * 2000 + [SEPARATOR],
        "unterminated.bin": [SEPARATOR, 1, 2, 3, 4, 5, 6],
        "blank-documents.bin": [SEPARATOR] * 20,
        "bytes-like-the-separator.bin": [0x0100, 0x0001] * 9,
        "empty.bin": [],
    }
    for filename, tokens in files.items():
        body = np.array(tokens, layout.dtype).tobytes()
        (tmp_path / filename).write_bytes(
            b"\x01" * layout.header_bytes + body + b"\x01" * bool(tokens)
        )
    files_df = list_token_files(spark, str(tmp_path))
    nulls_df = spark.createDataFrame(
        [(None, 4), ("nowhere", None)], "path string, length long"
    )
    files_df = (
        files_df.union(files_df).union(nulls_df).withColumn("start", lit("other"))
    )
    counts_df = count_tokens(files_df, layout, block_tokens, tile_blocks=5)
    counts_df = counts_df.withColumn("path", substring_index("path", "/", -1))
    assert sorted_rows(counts_df) == sorted_rows(
        row for file in files.items() for row in read_in_order(*file)
    )


def test_empty_file_list_returns_empty_result(spark):
    assert count_tokens(
        spark.createDataFrame([], "path string, length long"), TokenFormat(0)
    ).isEmpty()


def test_raises_if_file_is_truncated_after_listing(spark, tmp_path):
    (tmp_path / "short.bin").write_bytes(bytes(4))
    files_df = spark.createDataFrame(
        [(f"{tmp_path}/short.bin", 400)], "path string, length long"
    )
    with pytest.raises(Exception, match="shorter than it was listed"):
        count_tokens(files_df, TokenFormat(0))
