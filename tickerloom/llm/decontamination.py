"""Detect benchmark text in training documents by winnowing, using only built-in Spark functions.

Documents and benchmark items are both fingerprinted with the minimum k-gram hash of each window of
words (Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same k-gram, so joining
on fingerprints finds every shared window while using only a few of a document's k-grams. Each
candidate match is then extended to its full window and verified word for word. Documents are
scanned once and never shuffled: only the few words around each candidate fingerprint are passed
downstream.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import ascii_lower
from tickerloom.operators.joins import salted_join
from tickerloom.operators.sets import union_all
from tickerloom.scratch import materialize

# Any non-alphanumeric ASCII character is a word separator.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A packed hash (``mark`` column) stores a k-gram's position in the low bits of its hash, so taking
# the minimum breaks ties by leftmost position. A word array too long for this mask would not fit in
# a Spark row.
_POSITION_MASK = 2**27 - 1

# Benchmark fingerprints are broadcast as a bitmap of at most 2**_CELL_BITS 64-bit cells.
_CELL_BITS = 22


class _WinnowingScheme(NamedTuple):
    """Winnowing over ``gram``-word hashes that detects every shared run of ``guarantee`` words."""

    guarantee: int
    gram: int

    @classmethod
    def for_window(cls, length: int, full_window: int) -> _WinnowingScheme:
        """Choose the scheme for a window of ``length`` words.

        Each scheme costs a pass over the text, so short items round down to a shared power of two.
        """
        guarantee = length if length == full_window else 2 ** (length.bit_length() - 1)
        return cls(guarantee, min(guarantee, -(-full_window // 2)))

    @property
    def marks(self) -> str:
        return f"marks_{self.guarantee}"

    def winnow(self, df: DataFrame) -> DataFrame:
        """Add the ``self.marks`` column with the minimum packed hash of each window of ``words``."""
        words, grams = F.col("words"), F.col("grams")

        def hash_gram(position: Column) -> Column:
            gram_words = (words[position + i] for i in range(self.gram))
            return (
                F.xxhash64(*gram_words).bitwiseAND(~_POSITION_MASK).bitwiseOR(position)
            )

        def get_min_hash(position: Column) -> Column:
            hashes = [
                grams[position + i] for i in range(self.guarantee - self.gram + 1)
            ]
            return F.least(*hashes) if len(hashes) > 1 else hashes[0]

        return df.withColumn(
            "grams", F.transform(_window_starts(words, self.gram), hash_gram)
        ).withColumn(
            self.marks,
            F.transform(
                _window_starts(grams, self.guarantee - self.gram + 1), get_min_hash
            ),
        )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Report the words that each row of ``documents`` shares with the ``benchmark``.

    A window is ``window`` consecutive words of a benchmark item, or the whole item if it is
    shorter. A document word matches if it is part of an occurrence of any window. Only ASCII
    letters are lowercased.

    Documents have ``doc_id`` and ``text``, and items have ``item_id`` and ``text``; other columns
    are ignored. A null or empty text has no words. Items with a null id still match but are not
    listed, and rows with the same ``item_id`` count as one item. Documents are evaluated row by
    row, even if their ids are null or duplicated. An empty benchmark produces no matches.

    Returns:
        ``doc_id``, ``n_words``, the matched word count ``n_hit``, the sorted matching ``item_ids``,
        and the matched ``spans`` as zero-based, half-open word ranges from ``start`` to ``end``.
    """
    word_counts, matches = _find_matching_windows(documents, benchmark, window)
    matches_by_doc = matches.groupBy("row").agg(
        F.collect_set(F.struct("start", "length")).alias("windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    positions = F.transform(
        "windows", lambda w: F.sequence(w.start, w.start + w["length"] - 1)
    )
    hits = matches_by_doc.withColumn(
        "hit", F.sort_array(F.array_distinct(F.flatten(positions)))
    ).select(
        "row",
        F.size("hit").alias("n_hit"),
        "item_ids",
        _collapse_to_ranges(F.col("hit")).alias("spans"),
    )
    return word_counts.join(hits, "row", "left").select(
        "row.doc_id",
        *(
            F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
            for name in ("n_words", "n_hit")
        ),
        *(F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` would match any word, keeping all columns."""
    _, matches = _find_matching_windows(documents, benchmark, window)
    contaminated_keys = materialize(matches.select("row").distinct())
    return documents.join(
        contaminated_keys, _row_key() == contaminated_keys["row"], "left_anti"
    )


def _row_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row")


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower("text"), F.lit(WORD_PATTERN), 0).alias(
        "words"
    )


def _window_starts(array: Column, length: Column | int) -> Column:
    """Return the zero-based start index of every sliding window of ``length`` elements."""
    last_start = F.size(array) - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )


def _collapse_to_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct integers into half-open ranges of consecutive values."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
    )


def _extract_phrase(start: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, "length"), " ").alias("phrase")


def _extract_fingerprint(packed_hash: Column) -> Column:
    return packed_hash.bitwiseAND(~_POSITION_MASK).alias("fingerprint")


def _place(packed_hash: Column) -> Column:
    return packed_hash.bitwiseAND(_POSITION_MASK).cast("int")


def _find_matching_windows(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` per ``row`` key, and each match's ``start``, ``length`` and ``item_id``."""
    window_length = F.greatest(F.least(F.size("words"), F.lit(window)), F.lit(1))
    items = benchmark.select("item_id", _words()).withColumn("length", window_length)
    (lengths,) = items.filter("size(words) > 0").agg(F.collect_set("length")).first()
    lengths_by_scheme: dict[_WinnowingScheme, list[int]] = {}
    for length in lengths or [window]:
        lengths_by_scheme.setdefault(
            _WinnowingScheme.for_window(length, window), []
        ).append(length)

    windows = materialize(
        union_all(
            _build_benchmark_windows(items, *entry)
            for entry in lengths_by_scheme.items()
        )
    )
    seeds = materialize(
        _find_seed_candidates(documents, list(lengths_by_scheme), windows, window)
    )
    window_offsets = windows.select("fingerprint", "offset", "length").distinct()
    start = F.col("place") - F.col("offset")
    candidates = materialize(
        salted_join(
            seeds.filter("words IS NOT NULL"), window_offsets, ["fingerprint"], "inner"
        )
        .filter(start >= 0)
        .select(
            "row",
            start.alias("start"),
            "length",
            _extract_phrase(start - F.col("words_start")),
        )
    )
    phrases = windows.select("phrase", "length", "item_id").distinct()
    return (
        seeds.filter("is_first").select("row", "n_words"),
        salted_join(candidates, phrases, ["phrase", "length"], "inner"),
    )


def _build_benchmark_windows(
    items: DataFrame, scheme: _WinnowingScheme, lengths: list[int]
) -> DataFrame:
    """Return each window of the given lengths with its fingerprint and that k-gram's ``offset``."""
    start = F.col("start")
    packed_hash = F.col(scheme.marks)[start]
    offset = (_place(packed_hash) - start).alias("offset")
    return (
        scheme.winnow(items.filter(F.col("length").isin(lengths)))
        .withColumn("start", F.explode(_window_starts(F.col("words"), F.col("length"))))
        .select(
            "item_id",
            "length",
            _extract_phrase(start),
            _extract_fingerprint(packed_hash),
            offset,
        )
    )


def _find_seed_candidates(
    documents: DataFrame,
    schemes: list[_WinnowingScheme],
    windows: DataFrame,
    context_words: int,
) -> DataFrame:
    """Return the fingerprints that pass the benchmark's bitmap filter, with surrounding ``words``.

    The filter can give false positives. Every document also keeps one row, flagged ``is_first``,
    that carries its word count.
    """
    cell = F.shiftrightunsigned("fingerprint", 64 - _CELL_BITS).alias("cell")
    bit_mask = F.expr(
        f"shiftleft(1L, int(shiftright(fingerprint, {58 - _CELL_BITS}) & 63))"
    )
    bitmap = windows.groupBy(cell).agg(F.bit_or(bit_mask).alias("bits"))
    is_candidate = F.col("bits").bitwiseAND(bit_mask) != 0

    tokenized = documents.select(_row_key(), _words())
    for scheme in schemes:
        tokenized = scheme.winnow(tokenized)
    packed_hashes = F.array_distinct(F.concat(*(scheme.marks for scheme in schemes)))
    words_start = F.greatest(F.col("place") - context_words, F.lit(0))
    return (
        tokenized.select(
            "row", "words", F.posexplode_outer(packed_hashes).alias("number", "mark")
        )
        .select(
            "*",
            _extract_fingerprint(F.col("mark")),
            _place(F.col("mark")).alias("place"),
        )
        .select("*", cell, (F.zeroifnull("number") == 0).alias("is_first"))
        .join(F.broadcast(bitmap), "cell", "left")
        .filter(is_candidate | F.col("is_first"))
        .select(
            *("row", "is_first", "fingerprint", "place"),
            F.array_size("words").alias("n_words"),
            words_start.alias("words_start"),
            F.when(
                is_candidate, F.slice("words", words_start + 1, 2 * context_words)
            ).alias("words"),
        )
    )
