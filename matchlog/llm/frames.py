"""Shared Spark helpers for corpus operators: columns, Arrow kernels and stage materialization."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from matchlog.llm.arrays import offsets_from_sizes, run_offsets
from matchlog.llm.text import CHUNK_BYTES, row_sizes, iter_text_chunks
from matchlog.session import overridden
from matchlog.sources.scratch import materialize

Columns = Mapping[str, Any]

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def row_key() -> Column:
    """Build a document join key that works even if ``doc_id`` is null or duplicated."""
    return struct("doc_id", xxhash64(to_valid_utf8()).alias("digest")).alias("key")


def keyed(documents: DataFrame) -> DataFrame:
    """Add the join ``key`` and nest all columns in a ``document`` struct to avoid name clashes."""
    return documents.select(row_key(), struct("*").alias("document"))


def column_sql_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a SQL type string."""
    return df.select(column).schema[0].dataType.simpleString()


def materialize_stage(
    df: DataFrame, label: str, replaces: DataFrame | None = None
) -> DataFrame:
    """Materialize a stage with zstd compression and clean up its shuffle files once written."""
    with overridden(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df, label, replaces)


def _batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts named arrays to an Arrow batch with the given DDL schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(columns, arrow_schema)


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields named arrays."""
    build_batch = _batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, kernel(batches)), schema)


def _run_block_kernel(
    kernel: Callable[..., Columns], *blocks: pa.RecordBatch | pa.Table
) -> Columns:
    """Release unused Arrow memory from the worker's previous block, then run the kernel."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return kernel(*blocks)


def map_rows(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Flat-map a kernel over rows that each hold a whole block of data."""

    def apply_per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                _run_block_kernel(kernel, batch[row : row + 1])
                for row in range(len(batch))
            )

    return map_batches(df, apply_per_row, schema)


def map_groups(
    key: str,
    kernel: Callable[..., Columns],
    schema: str,
    df: DataFrame,
    other_df: DataFrame | None = None,
) -> DataFrame:
    """Flat-map a kernel over bounded-size groups, cogrouping with ``other_df`` if provided."""
    build_batch = _batch_builder(schema)

    def apply_kernel(*groups: pa.Table) -> pa.Table:
        return pa.table(build_batch(_run_block_kernel(kernel, *groups)))

    if other_df is None:
        return df.groupBy(key).applyInArrow(lambda group: apply_kernel(group), schema)
    cogrouped = df.groupBy(key).cogroup(other_df.groupBy(key))
    return cogrouped.applyInArrow(lambda left, right: apply_kernel(left, right), schema)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``chunk_bytes`` of ``text``, preserving row order."""

    def iter_chunk_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + offsets_from_sizes(row_sizes(batch["text"]))
            chunk_ids = offsets[:-1] // chunk_bytes
            bytes_seen = offsets[-1]
            for start, end in pairwise(run_offsets(chunk_ids)):
                yield chunk_ids[start], batch[start:end]

    for _, slices in groupby(iter_chunk_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])


def map_chunks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map a kernel over chunks of rows. The input must have a ``text`` column."""
    return map_batches(
        df, lambda batches: map(kernel, rechunk_batches(batches, chunk_bytes)), schema
    )


def apply_text_kernel(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a kernel to chunks of whole texts as an Arrow UDF, returning one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_per_chunk(texts: pa.Array) -> pa.Array:
        results = map(kernel, iter_text_chunks(texts, chunk_bytes))
        return pa.concat_arrays([result.cast(arrow_type) for result in results])

    return arrow_udf(apply_per_chunk, result_type)(to_valid_utf8(text))
