"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

import numpy as np

from tickerloom.llm.words import concat_ranges, lengths_to_offsets


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal label probabilities per position and the expected transition counts.

    Args:
        emissions: The score of each label at each position, with all sequences concatenated.
        transitions: The score of each transition, indexed by source label and then target label.
        lengths: The length of each sequence.
    """
    # Pack positions in time-major order, longest sequence first. The sequences active at a time
    # step then form one contiguous slice and line up with a prefix of the previous step's slice.
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    sequence_ids = longest_first[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
    order = lengths_to_offsets(lengths)[sequence_ids] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    step_offsets = lengths_to_offsets(batch_sizes)
    steps = [
        (slice(prev_start, prev_start + count), slice(curr_start, curr_start + count))
        for prev_start, curr_start, count in zip(
            step_offsets, step_offsets[1:], batch_sizes[1:]
        )
    ]

    packed_emissions = emissions[order].astype(np.float64)
    exp_emissions = np.exp(
        packed_emissions - packed_emissions.max(axis=1, keepdims=True)
    )
    exp_transitions = np.exp(transitions - transitions.max())

    forward = _normalize_rows(exp_emissions)
    for prev, curr in steps:
        forward[curr] = _normalize_rows(
            forward[prev] @ exp_transitions * exp_emissions[curr]
        )

    backward = np.ones_like(forward)
    expected = np.zeros_like(exp_transitions)
    for prev, curr in reversed(steps):
        message = _normalize_rows(exp_emissions[curr] * backward[curr])
        backward[prev] = message @ exp_transitions.T
        expected += (
            forward[prev] / _row_sums(forward[prev] * backward[prev])
        ).T @ message

    marginals = np.empty_like(forward)
    marginals[order] = _normalize_rows(forward * backward)
    return marginals, expected * exp_transitions


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones((matrix.shape[1], 1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _row_sums(matrix)
