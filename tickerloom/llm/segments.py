"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open range ``[start, end)`` and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the prefix sums at its start and end.

    ``lower`` is the stack index of the nearest earlier candidate with a lower starting prefix sum,
    or -1 if there is none. Following these back pointers instead of searching keeps the scan linear.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those on either side, ordered by position.

    Each segment has a positive sum that exceeds the sum of any of its proper subsegments.
    """
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    stack: list[_Candidate] = []
    for index, sum_before, sum_after in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, stack_index = index, len(stack) - 1
        while stack_index >= 0:
            previous = stack[stack_index]
            if previous.before < sum_before:
                if previous.after >= sum_after:
                    break
                start = previous.start
                sum_before = previous.before
                del stack[stack_index:]
            stack_index = previous.lower
        stack.append(_Candidate(start, index + 1, sum_before, sum_after, stack_index))
    return [
        Segment(candidate.start, candidate.end, candidate.after - candidate.before)
        for candidate in stack
    ]
