"""Language identification by sparse multinomial logistic regression on character n-grams.

Document frequencies are computed over all training documents. The weights are fitted on a bounded
sample by follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., 2013), then
calibrated by temperature scaling on a held-out part of that sample (Guo et al., 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from matchlog.llm.arrays import (
    offsets_from_parent_indices,
    owners,
    to_struct_array,
    value_counts,
)
from matchlog.llm.frames import (
    Columns,
    map_batches,
    apply_text_kernel,
    rechunk_batches,
    to_valid_utf8,
)
from matchlog.llm.sampling import with_text_metadata, sample_texts
from matchlog.llm.text import split_terms, iter_text_chunks

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1
_CHUNK_BYTES = 1 << 17
_CALIBRATION_SHARE = 5


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, bucket, count) arrays for n-grams of lowercased, space-padded words."""
    terms = split_terms(texts, "LM")
    pad_positions = np.repeat(terms.text_bounds, 2)[1:-1]
    units = np.insert(terms.units, pad_positions, 0)
    offsets = terms.text_bounds + 2 * np.arange(len(texts) + 1)
    keep_mask = (units != 0) | (np.roll(units, 1) != 0)
    keep_mask[offsets[:-1]] = True
    units = units[keep_mask]
    text_keys = owners(offsets)[keep_mask] << _BUCKET_BITS

    keys, hashes = [], np.ones(len(units), np.uint32)
    for shift in range(min(_MAX_NGRAM_LENGTH, len(units))):
        count = len(units) - shift
        hashes = (hashes[:count] + units[shift:]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        keys.append(
            (text_keys[:count] | hashes >> 32 - _BUCKET_BITS)[
                text_keys[:count] == text_keys[shift:]
            ]
        )
    keys, counts = value_counts(np.concatenate([np.empty(0, np.int64), *keys]))
    return keys >> _BUCKET_BITS, keys & _NUM_BUCKETS - 1, counts


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sublinear TF-IDF vectors as (text index, bucket, value) arrays."""
    text_idx, buckets, counts = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[buckets]
    return (
        text_idx,
        buckets,
        values / np.sqrt(np.bincount(text_idx, values * values))[text_idx],
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``rows`` maps a bucket to its row in ``weights``, or -1 if absent."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the uncalibrated score of each language for each text."""
        text_idx, buckets, values = _tf_idf(texts, self.idf)
        active_idx = np.flatnonzero(self.rows[buckets] >= 0)
        text_idx, rows, values = (
            text_idx[active_idx],
            self.rows[buckets[active_idx]],
            values[active_idx],
        )
        scores = [
            np.bincount(text_idx, values * column[rows], len(texts))
            for column in self.weights.T
        ]
        return np.column_stack(scores)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability. Ties go to the first."""
        probabilities = _softmax(self.logits(texts) / self.temperature)
        languages = pa.array(self.languages).take(probabilities.argmax(axis=1))
        return to_struct_array(language=languages, score=probabilities.max(axis=1))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _compute_idf(texts_df: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each bucket.

    Counts are pre-aggregated per partition. An extra bucket holds the total document count.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_NUM_BUCKETS + 1, np.int64)
        for chunk in rechunk_batches(batches, _CHUNK_BYTES):
            np.add.at(counts, _count_ngrams(chunk["text"])[1], 1)
            counts[-1] += len(chunk)
        yield {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}

    partial_counts_df = map_batches(
        texts_df.select("text"), count_partition, "bucket int, texts long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.bincount(
        totals["bucket"].to_numpy(), totals["texts"].to_numpy(), _NUM_BUCKETS + 1
    )
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


class _FtrlOptimiser:
    """FTRL-Proximal with per-coordinate learning rates. Weights derive from two accumulators."""

    def __init__(self, num_classes: int, learning_rate: float, l1: float, l2: float):
        self.rate = learning_rate
        self.l1 = l1
        self.l2 = l2
        self.slopes = np.zeros((_NUM_BUCKETS, num_classes), np.float32)
        self.squares = np.zeros((_NUM_BUCKETS, num_classes), np.float32)

    def weights(self, buckets: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far. L1 zeroes most of them."""
        z = self.slopes[buckets]
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            np.sqrt(self.squares[buckets]) / self.rate + self.l2
        )

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the accumulators with one training example."""
        weights = self.weights(buckets)
        old_squares = self.squares[buckets]
        errors = _softmax((values[:, None] * weights).sum(axis=0))
        errors[label] -= 1
        gradients = np.outer(values, errors)
        new_squares = old_squares + gradients**2
        self.slopes[buckets] += (
            gradients
            - (np.sqrt(new_squares) - np.sqrt(old_squares)) / self.rate * weights
        )
        self.squares[buckets] = new_squares


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no labels.

    Targets are smoothed with one pseudo-example; otherwise perfect predictions would drive the
    temperature towards zero.
    """
    if not len(labels):
        return 1.0
    targets = np.full(logits.shape, 1 / logits.shape[1])
    targets[np.arange(len(labels)), labels] += len(labels)

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        )

    return float(min(np.geomspace(0.01, 100, 401), key=loss))


def train_language_id(
    documents: DataFrame,
    sample_bytes: int = 16 << 20,
    epochs: int = 2,
    learning_rate: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.05,
) -> LanguageModel:
    """Fit the classifier on the ``text`` and ``lang`` of the documents whose ``lang`` is not null.

    The weights are fitted on at most ``sample_bytes`` of whole texts, split evenly across up to 256
    languages so that the class prior is uniform.
    """
    labelled_df = documents.filter("lang IS NOT NULL").select(
        to_valid_utf8().alias("text"), col("lang").cast("string").alias("label")
    )
    idf = _compute_idf(labelled_df)
    sample = sample_texts(
        labelled_df, with_text_metadata(labelled_df, "label"), sample_bytes
    )
    is_holdout = np.zeros(len(sample.labels), dtype=bool)
    for label in range(len(sample.classes)):
        class_rows = np.flatnonzero(sample.labels == label)
        is_holdout[class_rows[_CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE]] = True

    optimiser = _FtrlOptimiser(len(sample.classes), learning_rate, l1, l2)
    train_texts = sample.texts.filter(~is_holdout)
    for _ in range(epochs):
        labels = iter(sample.labels[~is_holdout])
        for chunk in iter_text_chunks(train_texts, _CHUNK_BYTES):
            text_idx, buckets, values = _tf_idf(chunk, idf)
            for start, end in pairwise(
                offsets_from_parent_indices(text_idx, len(chunk))
            ):
                optimiser.learn(buckets[start:end], values[start:end], next(labels))

    active_buckets = np.flatnonzero((np.abs(optimiser.slopes) > l1).any(axis=1))
    bucket_to_row = np.full(_NUM_BUCKETS, -1, np.int32)
    bucket_to_row[active_buckets] = np.arange(len(active_buckets))
    model = LanguageModel(
        sample.classes, idf, bucket_to_row, optimiser.weights(active_buckets)
    )
    if not is_holdout.any():
        return model
    chunks = iter_text_chunks(sample.texts.filter(is_holdout), _CHUNK_BYTES)
    logits = np.concatenate([model.logits(chunk) for chunk in chunks])
    return replace(
        model, temperature=fit_temperature(logits, sample.labels[is_holdout])
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted ``language`` and its calibrated probability, ``score``.

    Null texts and texts with no letters get ``und`` with score 0, as does every text if the model
    has no languages. Ties go to the model's first tied language. Duplicate rows are each
    classified, and empty input gives an empty result.
    """
    result = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    if model.languages:
        result_type = "struct<language: string, score: double>"
        prediction = apply_text_kernel("text", model.predict, result_type, _CHUNK_BYTES)
        result = when(to_valid_utf8().rlike(r"\p{L}"), prediction).otherwise(result)
    return documents.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )
