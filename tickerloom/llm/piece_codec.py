"""SentencePiece encoding and decoding of text columns using the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tickerloom.functions.columns import ColumnOrName
from tickerloom.llm.piece_models import SPACE_MARKER, build_tokenizer, parse_model
from tickerloom.llm.workers import map_arrays, stream_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

_WORDS_PER_CALL = 16_384
_WORDS_PER_LINE = 64
# Each worker caches the token ids of the first words it sees, up to this many bytes of words.
_MEMORY_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class PieceCodec:
    """Column functions for encoding and decoding with a unigram or BPE SentencePiece model.

    Null is treated as empty text, which encodes to an empty array. Texts are encoded without
    truncation or BOS/EOS tokens, and rows are processed independently.

    Attributes:
        model: Contents of the model file, serialized with the tasks.
        threads: Number of encoding threads per task. Set this to match ``spark.task.cpus``. A
            Python worker's thread count is fixed the first time it encodes.
        piece_bytes: Size in bytes of each chunk of text to encode.
    """

    model: bytes = field(repr=False)
    threads: int = 2
    piece_bytes: int = 4 * 1024 * 1024

    @classmethod
    def from_file(cls, path: str | None = None, threads: int = 2) -> PieceCodec:
        """Load and validate a local model, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        model = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        parse_model(model)
        return cls(model, threads)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode a text column as arrays of token ids."""
        return stream_texts(text, self.encode_texts, "array<int>", self.piece_bytes)

    def encode_texts(self, texts: list[str]) -> pa.ListArray:
        """Encode texts from code already running inside a task, such as a token file writer."""
        return _get_backend(self).encode(texts)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode arrays of token ids to text.

        A null array decodes to an empty string. Null, control and out-of-range ids are skipped,
        and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        return map_arrays(
            lambda arrays: _get_backend(self).decode(arrays), "string", ids
        )

    def encode_verified(self, text: ColumnOrName) -> Column:
        """Return a struct of token ``ids`` and two validation flags computed on the full text.

        ``parity`` is true if the SentencePiece library produces the same ids. ``round_trip`` is
        true if the ids decode to the original text. It is false if the model's normalizer changes
        the text or the text contains the metaspace marker itself.
        """
        return stream_texts(
            text,
            lambda texts: _get_backend(self).encode_verified(texts),
            "ids array<int>, parity boolean, round_trip boolean",
            self.piece_bytes,
        )


class _Backend:
    """Per-worker tokenizer, lookup tables and word cache for a codec."""

    def __init__(self, codec: PieceCodec) -> None:
        os.environ.setdefault("RAYON_NUM_THREADS", str(codec.threads))
        model = parse_model(codec.model)
        self._codec = codec
        self._tokenizer = build_tokenizer(model)
        self._may_border_cut = np.isin(np.arange(256), model.word_border_bytes)
        self._plain_word = model.plain_word
        self._words = pa.array([], pa.large_string())
        self._ids_of_words = pa.array([], pa.list_(pa.int32()))
        # The last entry is a sentinel for out-of-range ids.
        self._surfaces = pa.array(
            [*map(model.surface, model.pieces), b""], pa.large_binary()
        )
        self._visible = pc.binary_length(self._surfaces).to_numpy() > 0
        self._has_prefix = np.array(
            [
                model.add_dummy_prefix and piece.text.startswith(SPACE_MARKER)
                for piece in model.pieces
            ]
        )

    @functools.cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._codec.model)

    def encode(self, texts: list[str]) -> pa.ListArray:
        words, text_offsets = self._cut_into_words(texts)
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_id_batches = (
            self._encode_words(dict_array.dictionary[start : start + _WORDS_PER_CALL])
            for start in range(n_cached, len(dict_array.dictionary), _WORDS_PER_CALL)
        )
        ids_by_word = pa.concat_arrays([self._ids_of_words, *new_id_batches])
        if dict_array.dictionary.nbytes <= _MEMORY_BYTES:
            self._words, self._ids_of_words = dict_array.dictionary, ids_by_word
        ids = ids_by_word.take(dict_array.indices[n_cached:])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, joining plain ones into lines for speed and splitting ids at the markers."""
        is_plain = pc.match_substring_regex(words, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain).to_pylist()
        starts = range(0, len(plain_words), _WORDS_PER_LINE)
        ids = self._encode_each(
            [" ".join(plain_words[n : n + _WORDS_PER_LINE]) for n in starts]
        ).values
        word_offsets = np.flatnonzero(np.append(self._has_prefix[ids.to_numpy()], True))
        plain_ids = pa.ListArray.from_arrays(word_offsets.astype(np.int32), ids)
        other_ids = self._encode_each(words.filter(~is_plain).to_pylist())
        original_order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(original_order)

    def _encode_each(self, words: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _cut_into_words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable words and return them with per-text offsets.

        Each split removes a single space, which the next word's dummy prefix restores.
        """
        utf8_texts = [text.encode() for text in texts]
        data = np.frombuffer(b" ".join([*utf8_texts, b""]), np.uint8)
        text_ends = np.cumsum([len(text) + 1 for text in utf8_texts]) - 1
        is_split = np.zeros(len(data), bool)
        spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
        is_left_safe, is_right_safe = (
            self._may_border_cut[data[spaces + shift]] for shift in (-1, 1)
        )
        is_split[spaces] = is_left_safe & is_right_safe
        is_split[text_ends] = True
        split_points = np.flatnonzero(is_split)
        offsets = np.append(0, split_points - np.arange(len(split_points)))
        words = pa.LargeStringArray.from_buffers(
            len(split_points), pa.py_buffer(offsets), pa.py_buffer(data[~is_split])
        )
        return words, np.append(0, np.searchsorted(split_points, text_ends) + 1)

    def decode(self, arrays: pa.ListArray) -> list[str]:
        ids = arrays.flatten().fill_null(-1).to_numpy()
        ends = np.cumsum(pc.list_value_length(arrays).fill_null(0).to_numpy())
        return [self._decode_one(row_ids) for row_ids in np.split(ids, ends)[:-1]]

    def _decode_one(self, ids: np.ndarray) -> str:
        ids = ids[(ids >= 0) & self._visible.take(ids, mode="clip")]
        if not len(ids):
            return ""
        _, offsets, data = self._surfaces.take(ids).buffers()
        size = int(np.frombuffer(offsets, np.int64)[len(ids)])
        return str(data[int(self._has_prefix[ids[0]]) : size], "utf-8", "replace")

    def encode_verified(self, texts: list[str]) -> pa.StructArray:
        ids = self.encode(texts)
        actual = np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])
        expected = self._original.encode_as_numpy(
            texts, num_threads=self._codec.threads
        )
        parity = list(map(np.array_equal, actual, expected))
        round_trip = [decoded == text for decoded, text in zip(self.decode(ids), texts)]
        return pa.StructArray.from_arrays(
            [ids, parity, round_trip], ["ids", "parity", "round_trip"]
        )


@functools.lru_cache(maxsize=2)
def _get_backend(codec: PieceCodec) -> _Backend:
    return _Backend(codec)
