"""Histograms by tree node, feature and bin, used to find each node's best split when training a forest."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from windrow.models.learner import N_BINS


class BestSplits(NamedTuple):
    """Each node's best split, with its reduction in squared error and the row count and target sum of each child."""

    gain: np.ndarray
    draw: np.ndarray
    last_left_bin: np.ndarray
    counts: np.ndarray
    targets: np.ndarray


@dataclass(frozen=True)
class NodeHistograms:
    """Sparse histograms of row counts and target sums. `slots` holds the non-empty (node, draw, bin) flat indices.

    Each node draws features in its own random order and may split on the first `max_features` that vary within it.
    """

    slots: np.ndarray
    counts: np.ndarray
    targets: np.ndarray
    n_nodes: int
    n_draws: int
    max_features: int
    min_leaf: int

    def __add__(self, other: NodeHistograms) -> NodeHistograms:
        combined = (
            np.append(getattr(self, name), getattr(other, name))
            for name in ("slots", "counts", "targets")
        )
        slots, counts, targets = sum_by_slot(*combined)
        return replace(self, slots=slots, counts=counts, targets=targets)

    def pieces(self, n_nodes: int) -> Iterator[NodeHistograms]:
        """Yield the histograms in chunks of up to `n_nodes` nodes."""
        stride = self.n_draws * N_BINS
        for first_node in range(0, self.n_nodes, n_nodes):
            chunk = slice(
                *np.searchsorted(
                    self.slots, [first_node * stride, (first_node + n_nodes) * stride]
                )
            )
            sums = {"counts": self.counts[chunk], "targets": self.targets[chunk]}
            slots = self.slots[chunk] - first_node * stride
            yield replace(
                self,
                slots=slots,
                **sums,
                n_nodes=min(n_nodes, self.n_nodes - first_node),
            )

    def condense(self) -> BestSplits:
        """Find each node's best split once all blocks are aggregated. Ties are broken by earliest draw, then bin."""
        n = self.n_nodes
        splits = BestSplits(
            np.zeros(n),
            np.zeros(n, np.intp),
            np.zeros(n, np.uint8),
            np.zeros((n, 2)),
            np.zeros((n, 2)),
        )
        if not len(self.slots):
            return splits
        starts, sizes = runs(self.slots // N_BINS)
        (n_left, n_total), (left_sum, total_sum) = (
            _segmented_cumsum(v, starts, sizes) for v in (self.counts, self.targets)
        )
        nodes = self.slots // (self.n_draws * N_BINS)
        is_valid = (
            _segmented_cumsum(sizes > 1, *runs(nodes[starts]))[0] <= self.max_features
        ).repeat(sizes)
        is_valid &= np.minimum(n_left, n_total - n_left) >= self.min_leaf
        gains = (
            is_valid
            * (left_sum - n_left * total_sum / n_total) ** 2
            * n_total
            / np.maximum(n_left * (n_total - n_left), 1)
        )

        starts, sizes = runs(nodes)
        best = np.flatnonzero(
            gains >= (np.maximum.reduceat(gains, starts) * (1 - 1e-9)).repeat(sizes)
        )
        best = best[runs(nodes[best])[0]]
        split_nodes, slots = nodes[best], self.slots[best]
        splits.gain[split_nodes], splits.draw[split_nodes] = (
            gains[best],
            slots // N_BINS % self.n_draws,
        )
        splits.last_left_bin[split_nodes] = (
            (slots + self.slots.take(best + 1, mode="clip")) // 2 % N_BINS
        )
        splits.counts[split_nodes] = np.column_stack(
            [n_left[best], n_total[best] - n_left[best]]
        )
        splits.targets[split_nodes] = np.column_stack(
            [left_sum[best], total_sum[best] - left_sum[best]]
        )
        return splits


def sum_by_slot(slots: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct slots and each column's per-slot sums. Values in the first column must be positive."""
    if slots.max(initial=-1) < 4 * len(slots):
        dense_sums = [np.bincount(slots, column) for column in columns]
        occupied_slots = np.flatnonzero(dense_sums[0] > 0)
        return occupied_slots, *(sums.take(occupied_slots) for sums in dense_sums)
    index_bits = len(slots).bit_length()
    packed_keys = np.sort(slots << index_bits | np.arange(len(slots)))
    slots, order = packed_keys >> index_bits, packed_keys & (1 << index_bits) - 1
    starts, sizes = runs(slots)
    group_ids = np.arange(len(starts)).repeat(sizes)
    return slots.take(starts), *(
        np.bincount(group_ids, column.take(order)) for column in columns
    )


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    bounds = np.concatenate(
        ([len(values) > 0], values[1:] != values[:-1], [True])
    ).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def _segmented_cumsum(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's cumulative sum within its segment, and that segment's total.

    `values` must be whole numbers. Integer arithmetic prevents rounding errors from carrying across segments.
    """
    prefix_sums = np.concatenate(([0], values.astype(np.int64).cumsum()))
    offsets = prefix_sums.take(starts)
    segment_totals = (prefix_sums.take(starts + sizes) - offsets).astype(float)
    return (prefix_sums[1:] - offsets.repeat(sizes)).astype(
        float
    ), segment_totals.repeat(sizes)
