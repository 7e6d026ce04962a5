"""Word shingle hashing and exact shingle similarity between pairs of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelframe.llm import ragged
from pixelframe.llm.texts import VALUE_BITS, Words

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Allow for floating-point error, so that a similarity exactly at the threshold still matches.
TOLERANCE = 1e-9


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def random_numbers(start: int, count: int) -> np.ndarray:
    """Return ``count`` values of a fixed pseudorandom uint64 sequence, beginning at index ``start``."""
    return mix64(
        np.arange(start + 1, start + count + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Combine the hashes along the last axis into one hash per row."""
    return mix64(rows @ (random_numbers(0, rows.shape[-1]) | 1))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each ``values[start:end]``, in time independent of the span lengths."""
    powers = np.cumprod(np.full(len(values) + 1, GOLDEN_GAMMA, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    shifts = powers[len(values) - starts] * pow(int(powers[-1]), -1, 1 << 64)
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * shifts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = ragged.from_binary(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


@dataclass(frozen=True)
class Shingles:
    """The distinct shingle hashes (in ascending order), shingle weights and word count of each text."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    n_words: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return ragged.offsets_to_parent_indices(self.offsets)

    @property
    def totals(self) -> np.ndarray:
        return ragged.sums(self.weights, self.offsets)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: two texts' shingles have a probability Jaccard similarity of at least ``threshold``.

    Words are lowercased runs of letters and digits. A text with fewer than ``shingle_words`` words is one shingle;
    a text with no words has no shingles and never matches. Shingles are weighted by frequency. If ``weighted`` is
    false, every weight is 1 and the measure reduces to standard Jaccard similarity.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighted: bool = True

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs at least one word"
            )

    def shingles(self, texts: pa.Array) -> Shingles:
        words = Words.of(pc.utf8_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = ragged.concat_ranges(words.offsets[:-1], counts)
        hashes = hash_spans(
            hash_strings(words.strings), starts, starts + np.repeat(widths, counts)
        )
        keys = np.sort(
            _pack_keys(
                np.repeat(np.arange(len(texts)), counts), hashes >> (64 - VALUE_BITS)
            )
        )
        run_offsets = ragged.find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        weights = (
            np.diff(run_offsets) if self.weighted else np.ones(len(keys), np.int64)
        )
        offsets = ragged.parent_indices_to_offsets(
            (keys >> VALUE_BITS).astype(np.int64), len(texts)
        )
        return Shingles(keys & ((1 << VALUE_BITS) - 1), weights, offsets, words.counts)

    def holds(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return, element-wise, whether the left and right texts are near-duplicates."""
        left = self.shingles(left_texts)
        right = self.shingles(right_texts)
        left_keys = _pack_keys(left.owners, left.hashes)
        right_keys = _pack_keys(right.owners, right.hashes)
        _, left_idx, right_idx = np.intersect1d(
            left_keys, right_keys, assume_unique=True, return_indices=True
        )
        common = (
            left.owners[left_idx],
            left.weights[left_idx],
            right.weights[right_idx],
        )
        return pa.array(self.is_reached(*common, left.totals, right.totals))

    def is_reached(
        self,
        pair_ids: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
        x_totals: np.ndarray,
        y_totals: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair meets the threshold. Arguments are as for :func:`probability_jaccard`.

        Most pairs are pruned by an upper bound based only on the weight of their unshared shingles.
        """
        with np.errstate(divide="ignore", invalid="ignore"):
            inverse_bound = x_totals / np.bincount(pair_ids, x, len(x_totals))
            inverse_bound += y_totals / np.bincount(pair_ids, y, len(y_totals)) - 1
        is_candidate = (inverse_bound * (self.threshold - TOLERANCE) <= 1)[pair_ids]
        similarities = probability_jaccard(
            pair_ids[is_candidate], x[is_candidate], y[is_candidate], x_totals, y_totals
        )
        return similarities >= self.threshold - TOLERANCE


def probability_jaccard(
    pair_ids: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    x_totals: np.ndarray,
    y_totals: np.ndarray,
) -> np.ndarray:
    """For each pair of texts, compute the sum over common shingles i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    ``pair_ids``, ``x`` and ``y`` hold each common shingle's pair index and two weights; the totals also include
    unshared shingles. After sorting by ``x / y``, the maximum is the ``y`` term before shingle i and the ``x`` term
    from i onwards (Moulton and Jiang, 2018).
    """
    order = np.lexsort((x / y, pair_ids))
    pair_ids = pair_ids[order]
    x = x[order]
    y = y[order]
    offsets = ragged.parent_indices_to_offsets(pair_ids, len(x_totals))
    x_cumsum = ragged.lengths_to_offsets(x)
    y_cumsum = ragged.lengths_to_offsets(y)
    x_suffix_sums = x_totals[pair_ids] - (x_cumsum[:-1] - x_cumsum[offsets[pair_ids]])
    y_prefix_sums = y_totals[pair_ids] - (
        y_cumsum[offsets[pair_ids + 1]] - y_cumsum[:-1]
    )
    return np.bincount(
        pair_ids, 1 / (x_suffix_sums / x + y_prefix_sums / y), len(x_totals)
    )


def _pack_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (text_indices.astype(np.uint64) << VALUE_BITS) | hashes
