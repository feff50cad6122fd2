"""Holdout splits and size-bounded sampling of labelled texts for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    when,
    xxhash64,
)

from matchlog.llm.frames import materialize_stage, column_sql_type, to_valid_utf8
from matchlog.llm.text import ROW_BYTES
from matchlog.sources.scratch import release

MAX_CLASSES = 256


class Sample(NamedTuple):
    """Distinct, untruncated texts in seeded random order. ``labels`` index into ``classes``."""

    texts: pa.Array
    labels: np.ndarray
    classes: list
    class_sizes: np.ndarray


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold (one of ``num_folds``) or has a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))


def with_text_metadata(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus a ``digest`` and ``size`` to use in place of the full text."""
    text = to_valid_utf8()
    size = octet_length(text).cast("long") + ROW_BYTES
    return documents.select(
        *columns, xxhash64(text).alias("digest"), size.alias("size")
    )


def sample_texts(
    documents: DataFrame, examples: DataFrame, sample_bytes: int
) -> Sample:
    """Sample up to ``sample_bytes`` of the texts listed in ``examples``, stratified by ``label``.

    Each class gets an equal byte budget, and duplicate texts count once. Only selected texts are
    shuffled. ``class_sizes`` counts all distinct examples so that a model can recover class priors.
    """
    examples = (
        examples.where("label IS NOT NULL").select("label", "digest", "size").distinct()
    )
    examples = materialize_stage(examples, "examples")
    eligible_bytes = F.sum(when(col("size") <= sample_bytes, col("size")).otherwise(1))
    class_stats = examples.groupBy("label").agg(
        count("*").alias("rows"), eligible_bytes.alias("size")
    )
    class_stats = sorted(class_stats.take(MAX_CLASSES + 1))
    if len(class_stats) > MAX_CLASSES:
        raise ValueError(f"a classifier can have at most {MAX_CLASSES} classes")

    # Downsample each class to about twice its budget, then apply the exact limit on the driver.
    spark = documents.sparkSession
    class_budget = sample_bytes // max(len(class_stats), 1)
    rates = spark.createDataFrame(
        [
            (stats.label, index, 2 * class_budget / stats.size)
            for index, stats in enumerate(class_stats)
        ],
        f"label {column_sql_type(examples, 'label')}, index int, rate double",
    )
    is_sampled = (col("digest") / 2.0**64 + 0.5 <= col("rate")) & (
        col("size") <= class_budget
    )
    candidates = (
        examples.join(broadcast(rates), "label").where(is_sampled).drop("label", "rate")
    )
    candidates = candidates.toArrow().sort_by("digest")
    cumulative_bytes = (
        candidates.to_pandas().groupby("index")["size"].cumsum().to_numpy()
    )
    selected = spark.createDataFrame(
        candidates.filter(cumulative_bytes <= class_budget)
    ).drop("size")
    texts = with_text_metadata(documents, to_valid_utf8().alias("text")).join(
        broadcast(selected), "digest"
    )
    table = (
        texts.distinct()
        .toArrow()
        .sort_by([("digest", "ascending"), ("index", "ascending")])
    )
    release(examples)
    table = table.take(np.random.default_rng(0).permutation(len(table)))
    return Sample(
        table["text"].combine_chunks(),
        table["index"].to_numpy(),
        [stats.label for stats in class_stats],
        np.array([stats.rows for stats in class_stats]),
    )
