"""Per-document token counts for flat, separator-delimited token files with no index.

Files are split into blocks that are scanned for separators independently. A prefix scan over the
block summaries then gives each block the number of preceding documents and the start offset of its
first document, which accounts for documents that span block boundaries.
"""

import re
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct

from matchlog.llm.arrays import to_list_array
from matchlog.llm.frames import Columns, map_rows, materialize_stage
from matchlog.operators.skew import shuffle_partitions


@dataclass(frozen=True)
class TokenFormat:
    """File layout: a header, then ids of a NumPy ``dtype``, with ``separator`` ending documents."""

    separator: int
    dtype: str = "<u2"
    header_bytes: int = 0


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and path."""
    scheme, rest = re.fullmatch(r"(?:(\w+):)?(.*)", path, re.DOTALL).groups("file")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``length`` of files in a directory or glob without reading them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def _find_document_ends(block: dict, layout: TokenFormat) -> np.ndarray:
    """Return the token offsets where documents end in a block, treating EOF as a document end."""
    itemsize = np.dtype(layout.dtype).itemsize
    file_system, path = resolve_file_system(block["path"])
    with file_system.open_input_file(path) as file:
        data = file.read_at(
            block["tokens"] * itemsize, layout.header_bytes + block["start"] * itemsize
        )
    if len(data) < block["tokens"] * itemsize:
        raise EOFError(f"{block['path']} is shorter than it was listed")
    is_separator = np.frombuffer(data, layout.dtype) == layout.separator
    is_unterminated = (
        block["start"] + block["tokens"] == block["file_tokens"]
        and not is_separator[-1]
    )
    return block["start"] + np.flatnonzero(np.append(is_separator, is_unterminated))


def _block_prefix_totals(summaries: DataFrame, tile_tokens: int) -> DataFrame:
    """Return the count and last end offset of the documents ending before each block in its file.

    The prefix scan runs within tiles of blocks and then over the tile totals. This avoids skew even
    when a single file holds most of the corpus.
    """

    def exclusive_scan(
        df: DataFrame, keys: list[str], order_col: str, alias: str
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(order_col)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        doc_count = coalesce(F.sum("ended").over(preceding), lit(0)).alias("ended")
        prefix = struct(doc_count, F.max("last_end").over(preceding).alias("last_end"))
        return df.select(*keys, order_col, prefix.alias(alias))

    blocks = summaries.withColumn("tile", expr(f"start div {tile_tokens}"))
    tiles = blocks.groupBy("path", "tile").agg(
        F.sum("ended").alias("ended"), F.max("last_end").alias("last_end")
    )
    block_prefixes = exclusive_scan(blocks, ["path", "tile"], "start", "near")
    tile_prefixes = exclusive_scan(tiles, ["path"], "tile", "far")
    return block_prefixes.join(tile_prefixes, ["path", "tile"]).selectExpr(
        "path",
        "start",
        "near.ended + far.ended AS ended",
        "coalesce(near.last_end, far.last_end, -1) AS last_end",
    )


def count_tokens(
    files: DataFrame,
    layout: TokenFormat,
    block_tokens: int = 1 << 22,
    tile_blocks: int = 1024,
) -> DataFrame:
    """Count tokens per document in the files listed by ``path`` and ``length`` in bytes.

    Each output row has the ``path``, the document's ``ordinal`` in the file, its ``first_token``
    offset, ``n_tokens`` excluding the separator, and a ``terminated`` flag, which can be false only
    for a file's last document. Consecutive separators produce an empty document. Files are
    deduplicated by path. Empty files, null entries and a truncated final token are ignored.
    """
    itemsize = np.dtype(layout.dtype).itemsize
    blocks = (
        files.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(
            expr(f"(max(length) - {layout.header_bytes}) div {itemsize}").alias(
                "file_tokens"
            )
        )
        .filter("file_tokens > 0")
        .withColumn(
            "start", expr(f"explode(sequence(0, file_tokens - 1, {block_tokens}))")
        )
        .withColumn("tokens", expr(f"least({block_tokens}, file_tokens - start)"))
        .repartition(shuffle_partitions(files.sparkSession), "path", "start")
    )

    def scan_block(row: pa.RecordBatch) -> Columns:
        ends = _find_document_ends(row.to_pylist()[0], layout)
        return row.to_pydict() | {"ends": to_list_array(ends, [0, len(ends)])}

    schema = "path string, start long, file_tokens long, ends array<long>"
    scanned = materialize_stage(map_rows(blocks, scan_block, schema), "separators")
    summaries = scanned.selectExpr(
        "path", "start", "size(ends) AS ended", "try_element_at(ends, -1) AS last_end"
    )
    with_totals = scanned.join(
        _block_prefix_totals(summaries, block_tokens * tile_blocks), ["path", "start"]
    )
    start_sql = "coalesce(get(ends, place - 1), last_end) + 1"
    spans_sql = f"transform(ends, (end, place) -> struct({start_sql} AS first, end))"
    return with_totals.selectExpr(
        "path", "file_tokens", "ended", f"posexplode({spans_sql})"
    ).selectExpr(
        "path",
        "ended + pos AS ordinal",
        "col.first AS first_token",
        "col.end - col.first AS n_tokens",
        "col.end < file_tokens AS terminated",
    )
