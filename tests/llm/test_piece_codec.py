"""Parity tests for the reimplemented tokenizer against the SentencePiece library."""

from __future__ import annotations

import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, evaluate_on_texts
from tickerloom.llm.piece_codec import PieceCodec
from tickerloom.llm.piece_models import ModelType, PieceType, parse_model

EDGE_CASE_PIECES = [
    "the",
    " ",
    "  ",
    " " * 17,
    "\n",
    "\t",
    "</s>",
    "<unk>",
    "<0x41>",
    "▁",
    "é",
    "ﬁ",
    "𓀀",
    "7",
    "ab",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_PIECES) | st.text(max_size=3)).map("".join),
    min_size=1,
)


def field(field_number, value):
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    return encode_varint(field_number * 8) + encode_varint(value)


def unigram_model(normalizer_spec=b"", byte_fallback=True, extra=()):
    """Build a small serialized unigram model with synthetic pieces and scores."""
    rng = random.Random(0)
    pieces = [
        ("<unk>", PieceType.UNKNOWN),
        ("<s>", PieceType.CONTROL),
        ("</s>", PieceType.CONTROL),
        *extra,
    ]
    pieces += [
        (f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256) if byte_fallback
    ]
    pieces += [
        (text, PieceType.NORMAL)
        for text in [*"▁abthefisunkx<>/014", "▁the", "he", "ab", "▁a", "fi"]
    ]
    scores = (
        -rng.uniform(2, 9) if piece_type == PieceType.NORMAL else 0.0
        for _, piece_type in pieces
    )
    serialized_pieces = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for (text, piece_type), score in zip(pieces, scores)
    )
    return (
        b"".join(serialized_pieces)
        + field(2, field(35, byte_fallback))
        + field(3, normalizer_spec)
    )


MODELS = {
    "bpe": lambda: PieceCodec.from_file().model,
    "unigram": unigram_model,
    "unigram without byte fallback": lambda: unigram_model(byte_fallback=False),
    "unigram that keeps spaces": lambda: unigram_model(
        field(3, False) + field(4, False)
    ),
    "unigram with a character map": lambda: unigram_model(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        + b"".join(field(field_number, True) for field_number in (3, 4, 5))
    ),
}


@pytest.mark.parametrize("name", MODELS)
def test_token_ids_match_sentencepiece(name):
    codec = PieceCodec(MODELS[name]())
    reference = SentencePieceProcessor(model_proto=codec.model)
    pieces_only_strategy = st.lists(
        st.lists(st.sampled_from(EDGE_CASE_PIECES)).map("".join), min_size=1
    )

    @given(pieces_only_strategy if "character map" in name else TEXTS_STRATEGY)
    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    def assert_ids_match(texts):
        assert codec.encode_texts(texts).to_pylist() == reference.encode(texts)

    assert_ids_match()


def test_parse_model_matches_sentencepiece():
    model_proto = PieceCodec.from_file().model
    model = parse_model(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert (model.algorithm, model.byte_fallback, len(model.pieces)) == (
        ModelType.BPE,
        True,
        32_000,
    )
    assert all(
        (piece.text, piece.score)
        == (reference.id_to_piece(piece_id), reference.get_score(piece_id))
        for piece_id, piece in enumerate(model.pieces)
    )


def test_parse_model_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        parse_model(unigram_model(extra=[("<tool>", PieceType.USER_DEFINED)]))


def test_edge_case_long_and_duplicate_texts_round_trip(spark):
    codec = PieceCodec.from_file()
    texts = [
        *EDGE_CASE_TEXTS,
        " a  b ",
        "</s>",
        "</s>",
        generate_prose(random.Random(0), 200_000),
    ]
    assert evaluate_on_texts(spark, codec.decode(codec.encode("text")), texts) == [
        t or "" for t in texts
    ]
    results = evaluate_on_texts(spark, codec.encode_verified("text"), [*texts, "a▁b"])
    assert all(row.parity for row in results)
    assert [row.round_trip for row in results] == [True] * len(texts) + [False]
    assert results[0].ids == [] and not any(2 in row.ids for row in results)
    assert evaluate_on_texts(spark, codec.encode_verified("text"), []) == []


def test_decode_skips_null_control_and_out_of_range_ids(spark):
    codec = PieceCodec.from_file()
    (hello_ids,) = codec.encode_texts(["hello"]).to_pylist()
    invalid_utf8_byte_id = 3 + 0xFF
    id_arrays = [None, [], [1, *hello_ids, None, -5, 10**6, 2], [invalid_utf8_byte_id]]
    df = spark.createDataFrame(
        [(ids,) for ids in id_arrays], "ids array<int>"
    ).coalesce(1)
    assert [row[0] for row in df.select(codec.decode("ids")).collect()] == [
        "",
        "",
        "hello",
        "�",
    ]
