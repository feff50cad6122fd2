"""SentencePiece encoding and decoding of whole corpora with a compiled transducer.

The model file is read once on the driver. Tasks receive the compiled arrays, whose size depends on
the vocabulary rather than the corpus. No shuffle is required.
"""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from matchlog.llm.arrays import list_offsets, to_list_array
from matchlog.llm.frames import apply_text_kernel
from matchlog.llm.normaliser import SPACE_MARKER, Normaliser
from matchlog.llm.transducer import MergeFilter, Transducer

DEFAULT_MODEL = "piece_bpe_32k.model"

# In a unigram model, an unknown character gets the lowest piece score minus the penalty, and a
# user-defined symbol gets the bonus for each byte after its first.
_UNKNOWN_PENALTY = 10
_SYMBOL_BONUS = 0.1
_CHUNK_BYTES = 4 << 20
_ROW_BATCH_SIZE = 512
_PieceType = ModelProto.SentencePiece
_TEXT_PIECE_TYPES = (_PieceType.NORMAL, _PieceType.USER_DEFINED)


@dataclass(frozen=True)
class PieceDecoder:
    """Inverse transducer, with two states because the first piece drops the dummy prefix space.

    ``surfaces`` holds the mid-text bytes for every id, followed by the start-of-text variants.
    """

    surfaces: pa.BinaryArray
    silent: np.ndarray
    unknown: int

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of piece ids to bytes."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        offsets = list_offsets(id_lists)
        ids = np.where((ids >= 0) & (ids < len(self.silent)), ids, self.unknown)
        non_control_indices = np.append(np.flatnonzero(~self.silent[ids]), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += len(self.silent)
        return pc.binary_join(to_list_array(self.surfaces.take(ids), offsets), b"")


@dataclass(frozen=True)
class PieceModel:
    """Encoder and decoder for a compiled SentencePiece model."""

    encoder: Transducer
    decoder: PieceDecoder


def _get_piece_ids(
    model: ModelProto, piece_type: int, space: str = " "
) -> dict[str, int]:
    pieces = enumerate(model.pieces)
    return {
        p.piece.replace(SPACE_MARKER, space): i
        for i, p in pieces
        if p.type == piece_type
    }


def _build_normaliser(model: ModelProto) -> Normaliser:
    spec = model.normalizer_spec
    symbols = _get_piece_ids(model, _PieceType.USER_DEFINED, SPACE_MARKER)
    return Normaliser(
        spec.precompiled_charsmap,
        spec.remove_extra_whitespaces,
        spec.add_dummy_prefix,
        symbols,
    )


def _build_encoder(model: ModelProto) -> Transducer:
    ids, symbols = _get_piece_ids(model, _PieceType.NORMAL), _get_piece_ids(
        model, _PieceType.USER_DEFINED
    )
    if not set(" " + "".join(ids)) <= ids.keys():
        raise ValueError(
            "the space and every character of a piece must be pieces themselves"
        )
    (unk_id,), byte_pieces = _get_piece_ids(
        model, _PieceType.UNKNOWN
    ).values(), _get_piece_ids(model, _PieceType.BYTE)
    byte_ids = np.array(
        [byte_pieces.get(f"<0x{byte:02X}>", unk_id) for byte in range(256)], np.int32
    )
    normaliser = _build_normaliser(model)
    costs = -np.array([piece.score for piece in model.pieces])
    symbol_sizes = np.array([len(symbol.encode()) for symbol in symbols])
    if model.trainer_spec.model_type == TrainerSpec.UNIGRAM:
        fallback_cost = costs[list(ids.values())].max() + _UNKNOWN_PENALTY
        costs[list(symbols.values())] = -_SYMBOL_BONUS * (symbol_sizes - 1)
        return Transducer(
            normaliser, ids | symbols, costs, byte_ids, unk_id, fallback_cost
        )

    merge_filter = MergeFilter(ids, costs)
    ids = {
        piece: piece_id
        for piece, piece_id in ids.items()
        if merge_filter.reachable[piece_id]
    }
    # Square the lengths so that a whole symbol costs less than any split into shorter symbols.
    costs = np.zeros(len(costs))
    costs[list(symbols.values())] = -(symbol_sizes**2)
    return Transducer(
        normaliser, ids | symbols, costs, byte_ids, unk_id, 1, merge_filter, symbols
    )


def _build_decoder(model: ModelProto) -> PieceDecoder:
    spec = model.normalizer_spec
    surfaces = []
    start_surfaces = []
    prefix = b" " if spec.add_dummy_prefix or spec.remove_extra_whitespaces else b""
    for piece in model.pieces:
        if piece.type in _TEXT_PIECE_TYPES:
            surface = piece.piece.replace(SPACE_MARKER, " ").encode()
        elif piece.type == _PieceType.BYTE:
            surface = bytes.fromhex(piece.piece[3:5])
        else:
            surface = model.trainer_spec.unk_surface.encode() * (
                piece.type == _PieceType.UNKNOWN
            )
        surfaces.append(surface)
        start_surfaces.append(
            surface.removeprefix(prefix) if piece.type in _TEXT_PIECE_TYPES else surface
        )
    piece_types = [piece.type for piece in model.pieces]
    is_control = np.equal(piece_types, _PieceType.CONTROL)
    return PieceDecoder(
        pa.array(surfaces + start_surfaces),
        is_control,
        piece_types.index(_PieceType.UNKNOWN),
    )


def compile_model(path: str | Path | None = None) -> PieceModel:
    """Compile a SentencePiece model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Supports BPE and unigram models with any character map and user-defined symbols. Without byte
    fallback, consecutive unknown characters map to a single unknown id. Unsupported settings raise
    ``ValueError`` rather than producing incorrect output.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    model = ModelProto.FromString(path.read_bytes())
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    unsupported_settings = {
        "is neither BPE nor unigram": trainer.model_type
        not in (trainer.BPE, trainer.UNIGRAM),
        "maps characters back": model.denormalizer_spec.precompiled_charsmap,
        "puts spaces last": trainer.treat_whitespace_as_suffix,
        "leaves spaces unmarked": not normaliser.escape_whitespaces,
        "has unused pieces": _get_piece_ids(model, _PieceType.UNUSED),
    }
    if errors := [
        message for message, present in unsupported_settings.items() if present
    ]:
        raise ValueError(f"{path.name} {' and '.join(errors)}")
    return PieceModel(_build_encoder(model), _build_decoder(model))


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode text as piece ids without BOS or EOS. Null or empty text yields an empty array."""
    return apply_text_kernel(text, model.encoder.encode, "array<int>", _CHUNK_BYTES)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids, inverting ``encode`` up to normalisation; "▁" becomes a space.

    Control ids are skipped, null and invalid ids decode to the unknown token's surface form, and
    invalid UTF-8 becomes U+FFFD. A null array decodes to an empty string.
    """
    decoder = model.decoder

    def decode_in_batches(rows: pa.Array) -> pa.Array:
        starts = range(0, max(len(rows), 1), _ROW_BATCH_SIZE)
        return pa.concat_arrays(
            [decoder.decode(rows[i : i + _ROW_BATCH_SIZE]) for i in starts]
        )

    return make_valid_utf8(arrow_udf(decode_in_batches, "binary")(ids).cast("string"))


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``token_ids`` and the count ``n_tokens``.

    Null or empty text yields no tokens. Duplicate rows are preserved, and empty input returns no
    rows. Encoding is exact for any text length, including long runs without whitespace.
    """
    encoded = documents.select("doc_id", encode("text", model).alias("token_ids"))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each document's ``token_ids``, returning ``doc_id`` and ``text``."""
    return encoded.select("doc_id", decode("token_ids", model).alias("text"))
