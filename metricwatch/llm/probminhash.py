"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

Signatures use ProbMinHash (Ertl, 2020): each shingle is a Poisson process whose rate is its weight, each arrival is
assigned to a random register, and each register stores the shingle with the earliest arrival. The probability that
two texts match in a register equals their similarity.
"""

from typing import NamedTuple

import numpy as np

from metricwatch.llm.arrays import (
    SpanHasher,
    Stream,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

# The text index and shingle hash are packed into one 64-bit key, so a single sort groups by both.
TEXTS_PER_BATCH = 1 << 10
_SHINGLE_BITS = 53
_DRAW_STRIDE = 0x9E3779B97F4A7C15
_ARRIVALS_PER_BATCH = 1 << 13


class Shingles(NamedTuple):
    """Distinct shingle hashes and their counts for a batch of texts, sorted by hash within each text."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Stream, shingle_size: int) -> "Shingles":
        """Build shingles for up to ``TEXTS_PER_BATCH`` texts.

        A text with fewer than ``shingle_size`` words, including an empty one, yields a single shingle.
        """
        n_words = np.diff(words.text_bounds)
        counts = np.maximum(n_words - shingle_size + 1, 1)
        starts = concat_ranges(words.text_bounds[:-1], counts)
        ends = starts + np.minimum(n_words, shingle_size).repeat(counts)
        hashes = (
            SpanHasher()(words.data, words.byte_at(starts), words.byte_at(ends))
            >> 64 - _SHINGLE_BITS
        )
        keys = np.sort(
            np.arange(len(counts), dtype=np.uint64).repeat(counts) << _SHINGLE_BITS
            | hashes
        )
        run_starts, weights = find_runs(keys)
        return cls(
            keys[run_starts] & (1 << _SHINGLE_BITS) - 1,
            weights,
            np.searchsorted(run_starts, lengths_to_offsets(counts)),
        )

    def of_text(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of one text."""
        text_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute ProbMinHash signatures, one row of registers per text.

    Sampling stops for a shingle once its arrival time is too late to update any register of its text.
    """
    n_texts = len(shingles.bounds) - 1
    min_arrivals = np.full(n_texts * n_registers, np.inf)
    signatures = np.zeros(n_texts * n_registers, np.uint64)
    hashes = shingles.hashes
    weights = shingles.weights
    text_indices = np.arange(n_texts).repeat(np.diff(shingles.bounds))
    last_arrivals = np.zeros(len(hashes))
    draw_offset = 0
    while len(hashes):
        # Short texts have few shingles that each need many arrivals, so draw several per iteration.
        n_draws = max(1, min(n_registers, _ARRIVALS_PER_BATCH // len(hashes)))
        random_bits = mix64(
            np.arange(draw_offset, draw_offset + n_draws, dtype=np.uint64)[:, None]
            * _DRAW_STRIDE
            + hashes
        )
        intervals = (
            -np.log(((random_bits >> 32).astype(np.uint32) + 0.5) / (1 << 32)) / weights
        )
        arrivals = last_arrivals + (
            intervals.cumsum(axis=0) if n_draws > 1 else intervals
        )
        slots = text_indices * n_registers + (
            (random_bits & 0xFFFFFFFF) * n_registers >> 32
        ).view(np.int64)
        np.minimum.at(min_arrivals, slots.ravel(), arrivals.ravel())
        min_indices = (min_arrivals[slots] == arrivals).ravel().nonzero()[0]
        signatures[slots.ravel()[min_indices]] = hashes.take(min_indices, mode="wrap")
        active = (
            arrivals[-1] < min_arrivals.reshape(n_texts, -1).max(axis=1)[text_indices]
        ).nonzero()[0]
        hashes = hashes[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_arrivals = arrivals[-1][active]
        draw_offset += n_draws
    return signatures.reshape(n_texts, n_registers)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the probability Jaccard similarity of two weighted shingle sets.

    This is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i). It reduces to standard Jaccard
    similarity when all weights are 1.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    positions = np.minimum(
        right_hashes.searchsorted(left_hashes), len(right_hashes) - 1
    )
    is_shared = right_hashes[positions] == left_hashes
    x = left_weights[is_shared]
    y = right_weights[positions[is_shared]]
    # After sorting by x / y, the maximum is the y term up to i and the x term after it.
    order = (x / y).argsort()
    x, y = x[order], y[order]
    x_terms = left_weights.sum() - x.cumsum()
    y_terms = right_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_terms / x + y_terms / y)).sum())
