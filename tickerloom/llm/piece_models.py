"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

from __future__ import annotations

import enum
import itertools
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers

# The metaspace marker, which represents a space inside pieces.
SPACE_MARKER = "▁"


class PieceType(enum.IntEnum):
    """Piece types, with values matching the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class ModelType(enum.IntEnum):
    """Tokenization algorithms, with values matching the SentencePiece protobuf schema."""

    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHAR = 4


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding/decoding settings parsed from a model file."""

    pieces: tuple[Piece, ...]
    algorithm: ModelType
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @property
    def word_border_bytes(self) -> list[int]:
        """Byte values between which text can be split at a space without changing its encoding."""
        has_multiword_pieces = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        if has_multiword_pieces or not self.add_dummy_prefix:
            return []
        # A character map may normalize anything except visible ASCII to a space. The marker also
        # counts as a space, so its bytes are excluded.
        max_byte = ord("~") if self.character_map else 0xFF
        return [
            byte
            for byte in range(ord("!"), max_byte + 1)
            if byte not in SPACE_MARKER.encode()
        ]

    @property
    def plain_word(self) -> str:
        """Regex matching words in which only the first piece starts with the metaspace marker."""
        has_marker = any(piece.text == SPACE_MARKER for piece in self.pieces)
        if not (has_marker and self.word_border_bytes):
            return r"[^\s\S]"
        return r"\A[!-~]+\z" if self.character_map else rf"\A[^ {SPACE_MARKER}]+\z"

    def surface(self, piece: Piece) -> bytes:
        """Return the UTF-8 bytes that a piece decodes to."""
        if piece.kind == PieceType.BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        if piece.kind == PieceType.UNKNOWN:
            return self.unknown_surface.encode()
        return (
            b""
            if piece.kind == PieceType.CONTROL
            else piece.text.replace(SPACE_MARKER, " ").encode()
        )


def parse_model(content: bytes) -> PieceModel:
    """Parse a serialized model. Field numbers and defaults follow its protobuf schema.

    Raises:
        ValueError: If the model uses a feature that ``build_tokenizer`` does not support.
    """
    fields = list(_iter_protobuf_fields(content))
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(number, b""))) for number in (2, 3)
    )
    model = PieceModel(
        pieces=tuple(
            _parse_piece(dict(_iter_protobuf_fields(value)))
            for number, value in fields
            if number == 1
        ),
        algorithm=ModelType(trainer.get(3, ModelType.UNIGRAM)),
        byte_fallback=bool(trainer.get(35, False)),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        character_map=normalizer.get(2, b""),
        add_dummy_prefix=bool(normalizer.get(3, True)),
        remove_extra_spaces=bool(normalizer.get(4, True)),
    )
    piece_types = {piece.kind for piece in model.pieces}
    unsupported = {
        "no unknown piece": PieceType.UNKNOWN not in piece_types,
        "whole words or characters as pieces": model.algorithm > ModelType.BPE,
        "user-defined or unused pieces": piece_types
        & {PieceType.USER_DEFINED, PieceType.UNUSED},
        "the marker at the end of words": trainer.get(24, False),
        "spaces without a marker": not normalizer.get(5, True),
    }
    if violations := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(
            f"cannot rebuild a SentencePiece model with {' and '.join(violations)}"
        )
    return model


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, PieceType(fields.get(3, PieceType.NORMAL)))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = iter(message)
    while tag := _read_varint(stream):
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            yield number, _read_varint(stream)
        elif wire_type in (1, 2, 5):
            size = _read_varint(stream) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield number, bytes(itertools.islice(stream, size))
        else:
            raise ValueError("not a SentencePiece model")


def _read_varint(stream: Iterator[int]) -> int:
    value = 0
    for index, byte in enumerate(stream):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            break
    return value


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer that reproduces the model's ids, treating control tokens as plain text."""
    tokenizer = Tokenizer(
        _build_unigram_model(model)
        if model.algorithm == ModelType.UNIGRAM
        else _build_bpe_model(model)
    )
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.remove_extra_spaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        )
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    tokenizer.normalizer = normalizers.Sequence(
        [*steps, normalizers.Replace(" ", SPACE_MARKER)]
    )
    return tokenizer


def _build_unigram_model(model: PieceModel) -> models.Unigram:
    min_score = min(piece.score for piece in model.pieces)

    def to_vocab_entry(piece: Piece) -> tuple[str, float]:
        if piece.kind == PieceType.NORMAL:
            return piece.text, piece.score
        if piece.kind == PieceType.BYTE:
            # Score below per-character encoding so a literal "<0x41>" is not read as a byte token.
            return piece.text, min_score * len(piece.text) - 1
        # Normalized text contains no spaces, so a leading space prevents this entry from matching.
        return f" {piece.text}", min_score

    unk_id = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)
    return models.Unigram(
        list(map(to_vocab_entry, model.pieces)), unk_id, model.byte_fallback
    )


def _build_bpe_model(model: PieceModel) -> models.BPE:
    scores = {
        piece.text: piece.score
        for piece in model.pieces
        if piece.kind == PieceType.NORMAL
    }
    merges = [
        (text[:split_index], text[split_index:])
        for text in scores
        for split_index in range(1, len(text))
        if text[:split_index] in scores and text[split_index:] in scores
    ]
    # On tied scores, as in runs of spaces, SentencePiece merges the leftmost piece first.
    merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
    return models.BPE(
        {piece.text: token_id for token_id, piece in enumerate(model.pieces)},
        merges,
        unk_token=next(
            piece.text for piece in model.pieces if piece.kind == PieceType.UNKNOWN
        ),
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
        cache_capacity=0,
    )
