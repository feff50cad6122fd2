"""Homomorphic fingerprints of a text's multiset of paragraphs.

Each paragraph is hashed to a wide vector, and the fingerprint is the lane-wise sum of the vectors
modulo a power of two (Bellare and Micciancio, 1997). Fingerprints are therefore independent of
paragraph order and can be updated incrementally without rereading the rest of the text.

64 lanes of 32 random bits are used to test equality. 256 lanes of 16 bits accumulate random signs;
the angle between two such sums estimates the paragraph overlap between the texts.

A paragraph is a non-empty run of characters between line breaks. A null or empty text has no
paragraphs and gets the zero fingerprint. A null fingerprint is treated as zero.
"""

from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from matchlog.llm.arrays import pack_binary, run_offsets, unpack_binary
from matchlog.llm.frames import apply_text_kernel, to_valid_utf8

_FINGERPRINT_DTYPE = np.dtype([("random", "<u4", 64), ("signs", "<i2", 256)])
_DIGEST_DTYPE = np.dtype([("random", "<u4", 64), ("sign_bits", "u1", 32)])
_PARAGRAPH_BATCH_SIZE = 1 << 12


def _sum_paragraph_hashes(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(pc.replace_substring(texts, "\r", "\n"), "\n")
    non_empty = pc.not_equal(lines.flatten(), "")
    paragraphs = lines.flatten().filter(non_empty).cast(pa.large_binary())
    text_idx = lines.value_parent_indices().filter(non_empty).to_numpy()

    sums = np.zeros(len(texts), _FINGERPRINT_DTYPE)
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        batch = slice(start, start + _PARAGRAPH_BATCH_SIZE)
        hashes = [
            shake_128(paragraph).digest(_DIGEST_DTYPE.itemsize)
            for paragraph in paragraphs[batch].to_pylist()
        ]
        digests = np.frombuffer(b"".join(hashes), _DIGEST_DTYPE)
        signs = 2 * np.unpackbits(digests["sign_bits"], axis=1).astype(np.int16) - 1
        run_starts = run_offsets(text_idx[batch])[:-1]
        for name, vectors in (("random", digests["random"]), ("signs", signs)):
            sums[name][text_idx[batch][run_starts]] += np.add.reduceat(
                vectors, run_starts, dtype=vectors.dtype
            )
    return sums


def _serialise_fingerprints(sums: np.ndarray) -> pa.Array:
    return pack_binary(sums, np.arange(len(sums) + 1)).cast(pa.binary())


def _deserialise_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    fixed_size = fingerprints.fill_null(bytes(_FINGERPRINT_DTYPE.itemsize)).cast(
        pa.binary(_FINGERPRINT_DTYPE.itemsize)
    )
    return unpack_binary(fixed_size, _FINGERPRINT_DTYPE)[0]


def fingerprint(text: Column | str) -> Column:
    """Compute the 768-byte fingerprint of a text's paragraphs, including duplicates."""
    return apply_text_kernel(
        text,
        lambda texts: _serialise_fingerprints(_sum_paragraph_hashes(texts)),
        "binary",
    )


def update_fingerprint(
    old: Column | str, deleted: Column | str, inserted: Column | str
) -> Column:
    """Subtract the ``deleted`` paragraphs from fingerprint ``old`` and add the ``inserted`` ones.

    Updates are commutative, so a paragraph may be deleted before it is inserted.
    """

    def apply_edits(
        fingerprints: pa.Array, deleted_texts: pa.Array, inserted_texts: pa.Array
    ) -> pa.Array:
        sums = _deserialise_fingerprints(fingerprints).copy()
        deleted_sums = _sum_paragraph_hashes(deleted_texts)
        inserted_sums = _sum_paragraph_hashes(inserted_texts)
        for name in _FINGERPRINT_DTYPE.names:
            sums[name] += inserted_sums[name] - deleted_sums[name]
        return _serialise_fingerprints(sums)

    return arrow_udf(apply_edits, "binary")(
        old, to_valid_utf8(deleted), to_valid_utf8(inserted)
    )


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Return 1 for equal fingerprints, otherwise an estimated text similarity in [0, 1).

    Estimates the cosine similarity of the paragraph count vectors. The standard error is at most
    1/16, provided no paragraph repeats often enough (about 30,000 times) to overflow a lane.
    """

    def cosine_similarity(left_binary: pa.Array, right_binary: pa.Array) -> pa.Array:
        left = _deserialise_fingerprints(left_binary)
        right = _deserialise_fingerprints(right_binary)
        a = left["signs"].astype(float)
        b = right["signs"].astype(float)
        norm_products = np.sqrt(np.vecdot(a, a) * np.vecdot(b, b))
        cosines = np.clip(
            np.vecdot(a, b) / np.maximum(norm_products, 1), 0, np.nextafter(1, 0)
        )
        return pa.array(np.where(left == right, 1.0, cosines))

    return arrow_udf(cosine_similarity, "double")(first, second)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row. Empty input gives an empty result."""
    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))
