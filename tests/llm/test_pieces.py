"""Test the transducer's encoding and decoding against the SentencePiece library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from matchlog.llm.pieces import (
    DEFAULT_MODEL,
    compile_model,
    decode_documents,
    encode_documents,
)
from matchlog.llm.queries import piece_encodings
from tests.llm.corpora import make_corpus_df, sorted_rows, edge_case_rows, read_rows

FRAGMENTS = [
    *"aab  \n\t.-=é▁日本🙂\x00я1",
    "the",
    "ing",
    " " * 17,
    "<s>",
    "<0x41>",
    "hahaha",
    "=====",
]
# User-defined symbols that overlap, share a prefix, contain spaces, or would be changed by normalisation.
SYMBOLS = ["<sep>", "<sep><sep>", "p><", "\n", "\n\n", "▁<mask>", "hahah", "ﬁ!", "Ａ"]
FRAGMENTS += [
    *"ﬁ!Ｂ㍿¨\x01\u0301\u0323\u200b\u3000",
    "e\u0301",
    "ｶﾞ",
    "\u1112\u1161\u11ab",
]
FRAGMENTS += [*SYMBOLS, "<mask>"]
VARIANTS = [
    "as given",
    "squeezed",
    "no prefix",
    "unigram",
    "mapped",
    "symbols",
    "no fallback",
    "mapped, squeezed, symbols",
    "unigram, mapped, squeezed, symbols, no fallback",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=20,
)


def load_default_model():
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )


def load_compiled_and_reference(proto, model_dir):
    (model_dir / "pieces.model").write_bytes(proto.SerializeToString())
    return compile_model(model_dir / "pieces.model"), SentencePieceProcessor(
        str(model_dir / "pieces.model")
    )


@pytest.fixture(scope="module")
def standard(tmp_path_factory):
    return load_compiled_and_reference(
        load_default_model(), tmp_path_factory.mktemp("model")
    )


def make_model_variant(options):
    proto = load_default_model()
    proto.normalizer_spec.remove_extra_whitespaces = "squeezed" in options
    proto.normalizer_spec.add_dummy_prefix = "no prefix" not in options
    if "unigram" in options:
        proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        # Use synthetic scores whose sums are exact in float32.
        scores = np.random.default_rng(0).integers(64, 900, 32_000)
        for piece, score in zip(proto.pieces[259:], scores):
            piece.score = -score / 64
    if "mapped" in options:
        normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc")
        spec = NormalizerSpec.FromString(normalizer.serialized_normalizer_spec())
        proto.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    if "symbols" in options:
        for symbol in SYMBOLS:
            proto.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    if "no fallback" in options:
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    return proto


@pytest.fixture(scope="module", params=VARIANTS)
def variant(request, tmp_path_factory):
    return load_compiled_and_reference(
        make_model_variant(request.param), tmp_path_factory.mktemp("model")
    )


@given(texts=TEXTS)
@settings(deadline=None)
def test_shortest_path_encoding_matches_sentencepiece(variant, texts):
    model, processor = variant
    encoded = model.encoder.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [processor.encode(text) for text in texts]


def test_encoding_of_long_runs_matches_sentencepiece(variant):
    model, processor = variant
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list("acgté"), 300 * size)) for size in range(1, 15)]
    texts += ["a" * 5001, "ha" * 900, "x" + " " * 777 + "y"]
    ids = model.encoder.encode(pa.array(texts)).to_pylist()
    assert ids == [processor.encode(text) for text in texts]


def test_edge_cases_round_trip(spark, standard):
    model, processor = standard
    rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    encoded_df = encode_documents(make_corpus_df(spark, edge_case_rows()), model)
    expected = [
        (doc_id, ids := processor.encode(text), len(ids)) for doc_id, text in rows
    ]
    assert sorted_rows(encoded_df) == sorted_rows(expected)
    expected_decoded = [(doc_id, text.replace("▁", " ")) for doc_id, text in rows]
    assert sorted_rows(decode_documents(encoded_df, model)) == sorted_rows(
        expected_decoded
    )


def test_edge_cases_with_normalisation_and_user_defined_symbols(spark, tmp_path):
    model, processor = load_compiled_and_reference(
        make_model_variant("mapped, squeezed, symbols, no fallback"), tmp_path
    )
    rows = [
        *edge_case_rows(),
        (20, "<mask> ﬁne ﬁ! ＡＢ<sep>"),
        (21, "\n" * 5001),
        (22, "\x01"),
    ]
    expected = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    encoded_df = encode_documents(make_corpus_df(spark, rows), model)
    assert sorted_rows(encoded_df.drop("n_tokens")) == sorted_rows(expected)
    expected_decoded = [
        (doc_id, processor.decode(ids) or "") for doc_id, ids in expected
    ]
    assert sorted_rows(decode_documents(encoded_df, model)) == sorted_rows(
        expected_decoded
    )


def test_decodes_valid_null_and_out_of_range_ids(spark, standard):
    model, processor = standard
    rng = np.random.default_rng(0)
    valid_ids = [[1, 272, 2], [0, 272], [1], [], [3 + 0xFF, 272], [3 + 0x20, 272]]
    valid_ids += rng.integers(259, 32_000, (50, 9)).tolist()
    rows = list(enumerate([*valid_ids, None, [None, -1, 32_000]]))
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), model
    )
    expected = [*map(processor.decode, valid_ids), "", processor.decode([0, 0, 0])]
    assert sorted(decoded_df.collect()) == list(
        enumerate(text or "" for text in expected)
    )


def test_empty_input_returns_empty_result(spark, standard):
    assert decode_documents(
        encode_documents(make_corpus_df(spark, []), standard[0]), standard[0]
    ).isEmpty()


def test_rejects_unsupported_model_type(tmp_path):
    proto = load_default_model()
    proto.trainer_spec.model_type = proto.trainer_spec.WORD
    with pytest.raises(ValueError, match="neither BPE nor unigram"):
        load_compiled_and_reference(proto, tmp_path)


def test_query_round_trips_every_document(spark, sample_tables, standard):
    rows = read_rows(sample_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, ids := standard[1].encode(text), len(ids), True)
        for doc_id, text in rows
    ]
    assert sorted_rows(piece_encodings(spark, sample_tables)) == sorted_rows(expected)
