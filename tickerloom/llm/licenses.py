"""Detect licence names and notices, including reworded notices, with a word-level suffix automaton.

Each text is streamed through the automaton to find the longest template match ending at each word.
Sufficiently long matches that occur in order in both the text and a template are chained, and a
chain that meets the template coverage threshold is reported as a notice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from tickerloom.functions.columns import ColumnOrName
from tickerloom.llm.license_templates import PHRASES, TEMPLATES
from tickerloom.llm.suffix_automaton import SuffixAutomaton
from tickerloom.llm.words import Words, alphanumerics, mix64, split_words
from tickerloom.llm.workers import map_texts

_RESULT_SCHEMA = (
    "n_words bigint, phrases array<struct<label: string, word: bigint>>, "
    "notices array<struct<label: string, coverage: double, start: bigint, end: bigint, "
    "template_start: int, template_end: int>>, score double"
)

_BIGRAM_HASH_BITS = 20


def scan_licenses(
    text: ColumnOrName,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    min_match: int = 3,
    max_gap: int = 8,
    min_coverage: float = 0.8,
) -> Column:
    """Scan the full text for licence names and notices and return the matches as a struct.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lower-cased.
    Null is treated as empty text, which yields no words, no matches and score 0. Rows are
    processed independently.

    Args:
        templates: ``(label, notice text)`` pairs to match approximately.
        phrases: ``(label, licence name)`` pairs to match exactly. Like templates, each must have
            at least two words.
        min_match: Minimum number of consecutive words in a template match.
        max_gap: Maximum number of words skipped between chained matches, in the text or template.
        min_coverage: Minimum fraction of a template's words a chain must match to be a notice.

    Returns:
        A struct of ``n_words``; ``phrases``, each with its label and zero-based start ``word``;
        ``notices``, each with its label, ``coverage``, text span in code points and template span
        in words; and ``score``, the maximum coverage of any chain. When notices overlap, the one
        with the highest product of matched words and coverage is kept, with ties broken by start
        position and then template order.
    """
    labels, patterns = zip(*templates, *phrases)
    words = split_words(patterns, alphanumerics())
    if min(words.counts.min(), min_match) < 2:
        raise ValueError("templates, phrases and matches need at least two words")
    bigram_filter = np.zeros(2**_BIGRAM_HASH_BITS, bool)
    bigram_filter[_hash_bigrams(words.hashes)] = True
    scanner = _LicenseScanner(
        SuffixAutomaton([tokens.tolist() for tokens in words.by_text(words.hashes)]),
        np.packbits(bigram_filter),
        labels,
        words.counts.tolist(),
        len(templates),
        min_match,
        max_gap,
        min_coverage,
    )
    return map_texts(text, scanner.scan, _RESULT_SCHEMA)


def _hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes[:-1]) + hashes[1:]) >> np.uint64(64 - _BIGRAM_HASH_BITS)


class _MatchChain(NamedTuple):
    """A chain of matches against one template, with its word spans in the text and template."""

    matched: int
    template: int
    start: int
    end: int
    template_start: int
    template_end: int


@dataclass(frozen=True)
class _LicenseScanner:
    """Licence matcher whose automaton indexes the templates first, then the phrases."""

    automaton: SuffixAutomaton
    known_pairs: np.ndarray
    labels: Sequence[str]
    sizes: Sequence[int]
    n_templates: int
    min_match: int
    max_gap: int
    min_coverage: float

    def scan(self, texts: list[str]) -> list[tuple]:
        words = split_words(texts, alphanumerics())
        results = [(count, [], [], 0.0) for count in words.counts.tolist()]
        for text_index, candidate_ranges in self._stretches(words).items():
            word_slice = slice(*words.offsets[text_index : text_index + 2])
            phrases, matches = self._stream(words.hashes[word_slice], candidate_ranges)
            chains = list(self._chain(matches))
            starts, ends = (
                words.starts[word_slice],
                words.starts[word_slice] + words.lengths[word_slice],
            )
            notices = [
                (
                    self.labels[chain.template],
                    self._coverage(chain),
                    starts[chain.start],
                    ends[chain.end - 1],
                    chain.template_start,
                    chain.template_end,
                )
                for chain in self._notices(chains, len(starts))
            ]
            score = max(map(self._coverage, chains), default=0.0)
            results[text_index] = (len(starts), phrases, notices, score)
        return results

    def _stretches(self, words: Words) -> dict[int, list[tuple[int, int]]]:
        """Return each text's candidate word ranges, in which every bigram passes the hash filter.

        Matches outside these ranges are at most one word long, so the automaton can skip them.
        """
        text_indices = words.owners
        passes_filter = np.unpackbits(self.known_pairs).view(bool)[
            _hash_bigrams(words.hashes)
        ]
        is_candidate = passes_filter & (text_indices[1:] == text_indices[:-1])
        bounds = np.flatnonzero(
            np.diff(is_candidate, prepend=False, append=False)
        ).reshape(-1, 2)
        range_to_text = text_indices[bounds[:, 0]]
        ranges_by_text = defaultdict(list)
        for text_index, (first, last) in zip(
            range_to_text.tolist(), (bounds.T - words.offsets[range_to_text]).T.tolist()
        ):
            ranges_by_text[text_index].append((first, last + 1))
        return ranges_by_text

    def _stream(
        self, tokens: np.ndarray, candidate_ranges: list[tuple[int, int]]
    ) -> tuple[list[tuple[str, int]], list[_MatchChain]]:
        """Find phrases and maximal template matches of ``min_match`` or more words, in end order."""
        phrases, matches = [], []
        for start, stop in candidate_ranges:
            statistics = [
                *self.automaton.matching_statistics(tokens[start:stop].tolist()),
                (0, 0),
            ]
            for offset, (state, length) in enumerate(statistics[:-1]):
                end = start + offset + 1
                phrases += [
                    (self.labels[phrase], end - self.sizes[phrase])
                    for phrase in self.automaton.completed(state, length)
                    if phrase >= self.n_templates
                ]
                if length >= self.min_match and statistics[offset + 1][1] <= length:
                    matches += [
                        _MatchChain(
                            length,
                            template,
                            end - length,
                            end,
                            template_end - length,
                            template_end,
                        )
                        for template, template_end in self.automaton.ends[state]
                        if template < self.n_templates
                    ]
        return phrases, matches

    def _chain(self, matches: list[_MatchChain]) -> Iterator[_MatchChain]:
        """For each match, yield the chain ending at it that has the most matched words."""
        active_chains: dict[int, list[_MatchChain]] = defaultdict(list)
        for match in matches:
            candidates = [
                prev
                for prev in active_chains[match.template]
                if match.start - prev.end <= self.max_gap
            ]
            best = match
            for prev in candidates:
                n_added = min(
                    match.matched,
                    match.end - prev.end,
                    match.template_end - prev.template_end,
                )
                can_extend = (
                    n_added > 0
                    and match.template_start - prev.template_end <= self.max_gap
                )
                if can_extend and prev.matched + n_added > best.matched:
                    best = prev._replace(
                        matched=prev.matched + n_added,
                        end=match.end,
                        template_end=match.template_end,
                    )
            active_chains[match.template] = [*candidates, best]
            yield best

    def _notices(self, chains: list[_MatchChain], n_words: int) -> list[_MatchChain]:
        candidates = [
            chain for chain in chains if self._coverage(chain) >= self.min_coverage
        ]
        candidates.sort(
            key=lambda c: (-c.matched * self._coverage(c), c.start, c.template)
        )
        is_covered, selected = np.zeros(n_words, bool), []
        for chain in candidates:
            if not is_covered[chain.start : chain.end].any():
                is_covered[chain.start : chain.end] = True
                selected.append(chain)
        return sorted(selected, key=lambda chain: chain.start)

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.matched / self.sizes[chain.template]
