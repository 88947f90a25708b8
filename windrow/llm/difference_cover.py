"""Sort suffix buckets using a difference-cover sample (Kärkkäinen, 2007; Burkhardt and Kärkkäinen, 2003).

The sample contains the suffixes whose position modulo `PERIOD` is in `COVER`, and its ranks are precomputed. For any
two positions, some common shift of less than one period moves both into the sample. Two suffixes that tie on their
first period can therefore be ordered with one rank lookup, regardless of the length of their common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Every residue modulo the period is a difference of two members of the cover.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)

_WORD_BYTES = 8

# For each pair of residues, the smallest shift that moves both into the cover.
_IS_SAMPLED_AT_SHIFT = np.isin(
    np.add.outer(range(PERIOD), range(PERIOD)) % PERIOD, COVER
)
_SHIFTS = (_IS_SAMPLED_AT_SHIFT[:, None] & _IS_SAMPLED_AT_SHIFT).argmax(axis=2)


class SuffixSorter:
    """Sorts suffixes of `data` by their first `depth` bytes. `depth` must be at least `2 * PERIOD`."""

    def __init__(self, data: np.ndarray, depth: int):
        n_periods = len(data) // PERIOD + 1
        padded = np.zeros((n_periods + 2) * PERIOD + _WORD_BYTES, np.uint8)
        padded[: len(data)] = data
        self._words = np.ndarray(
            len(padded) - _WORD_BYTES, ">u8", padded, strides=1
        ).astype(np.uint64)
        self._depth = depth
        self._ranked_depth = (depth - PERIOD) // PERIOD * PERIOD
        sample = (np.arange(n_periods)[:, None] * PERIOD + COVER).ravel()
        self._ranks = np.zeros(len(padded), np.int32)
        self._ranks[sample] = self._rank_sample(sample)

    def sort(
        self, suffixes: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated per-bucket suffix arrays and a mask of entries tied with their predecessor.

        Tied entries share their first `depth` bytes. Bucket ids must be below 2 ** 24. Suffixes are sorted by their
        first five bytes, then refined with three-way quicksort.
        """
        keys = buckets.astype(np.uint64) << 40 | self._words[suffixes] >> 24
        key_order = np.argsort(keys)
        suffix_array = suffixes[key_order]
        is_group_start = _flag_group_starts(keys[key_order])
        pending = np.flatnonzero(~_flag_singletons(is_group_start))
        while len(pending):
            pending_suffixes = suffix_array[pending]
            start_mask = is_group_start[pending]
            group_ids = np.cumsum(start_mask) - 1
            group_starts = np.flatnonzero(start_mask)
            pivots = pending_suffixes[
                (group_starts + np.append(group_starts[1:], len(pending_suffixes))) // 2
            ]
            signs = self._compare(pending_suffixes, pivots[group_ids])
            partition_order = np.argsort(3 * group_ids + signs, kind="stable")
            signs = signs[partition_order]
            suffix_array[pending] = pending_suffixes[partition_order]
            is_group_start[pending] = start_mask = start_mask | _flag_group_starts(
                signs
            )
            pending = pending[(signs != 0) & ~_flag_singletons(start_mask)]
        return suffix_array, ~is_group_start

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes pairwise, returning -1, 0 or 1 for each pair."""
        signs = np.zeros(len(left), np.int8)
        tied = np.flatnonzero(left != right)
        left, right = left[tied], right[tied]
        for values, shift in self._comparison_steps():
            shift = _SHIFTS[left % PERIOD, right % PERIOD] if shift is None else shift
            left_values = values[left + shift]
            right_values = values[right + shift]
            is_equal = left_values == right_values
            if not is_equal.all():
                signs[tied] = (left_values > right_values).view(np.int8) - (
                    left_values < right_values
                )
                tied = tied[is_equal]
                left = left[is_equal]
                right = right[is_equal]
        return signs

    def _comparison_steps(self) -> Iterator[tuple[np.ndarray, int | None]]:
        """Yield (values, shift) for the first period, the sample ranks, then trailing bytes the ranks may not cover.

        A shift of None means that each pair uses its own shift from `_SHIFTS`.
        """
        yield from ((self._words, shift) for shift in range(0, PERIOD, _WORD_BYTES))
        yield self._ranks, None
        for shift in range(self._ranked_depth, self._depth, _WORD_BYTES):
            yield self._words, min(shift, self._depth - _WORD_BYTES)

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample by prefix doubling. Steps are multiples of the period, so lookups stay within the sample."""
        ranks = _dense_ranks(self._words[sample])
        for shift in range(_WORD_BYTES, PERIOD, _WORD_BYTES // 2):
            ranks = _dense_ranks(
                ranks << 32 | (self._words[sample + shift] >> 32).view(np.int64)
            )
        depth = PERIOD
        while depth < self._ranked_depth:
            step = min(depth, self._ranked_depth - depth)
            ranks = _dense_ranks(
                ranks << 32 | np.roll(ranks, -step // PERIOD * len(COVER))
            )
            depth += step
        return ranks


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _flag_group_starts(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _flag_singletons(is_group_start: np.ndarray) -> np.ndarray:
    return is_group_start & np.append(is_group_start[1:], True)
