"""Histogram-based random forests, grown one level per step from sums per (tree, node, feature, bin).

Features are binned at their exact quantiles. Each tree uses a Poisson bootstrap, since no task sees the full dataset,
and the weights are sampled once per block. In each step, every block routes its rows to the open nodes and builds
partial histograms. Spark aggregates these by node range and returns only the best splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from windrow.models.learner import (
    N_BINS,
    Block,
    Candidate,
    Learner,
    ModelPart,
    DatasetProfile,
    PartialSums,
)
from windrow.models.node_sums import BestSplits, NodeHistograms, runs, sum_by_slot
from windrow.operators.hashing import splitmix64, hash_to_uniforms

SEED = 42
NODES_PER_TASK = 2048

# Trees are processed in batches of roughly this many row draws, so that the arrays fit in the CPU cache.
DRAWS_AT_ONCE = 1 << 16

# Targets are quantised to multiples of this fraction of their spread, so sums are exact and tie-breaking does not
# depend on summation order.
TARGET_STEP = 2.0**-22

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


class _TreeBatchSample(NamedTuple):
    """The bootstrap sample for a batch of consecutive trees, sorted by tree.

    Rows with identical bins are aggregated into one entry, indexed by `row`.
    """

    tree: np.ndarray
    row: np.ndarray
    count: np.ndarray
    target: np.ndarray


class _BootstrapSample(NamedTuple):
    """A block's bootstrap sample. `stands` holds the tree batches, and `bins` is indexed by feature, then by `row`."""

    bins: np.ndarray
    stands: list[_TreeBatchSample]


class RandomForestLearner(Learner):
    """Fits a random forest for each candidate.

    Candidates that differ only in `n_estimators`, `max_depth` or `min_samples_split` are pruned from the same trees.
    """

    has_large_sums = True
    prepares_rows = True

    def __init__(self, candidates: Sequence[Candidate], profile: DatasetProfile):
        super().__init__(candidates, profile)

        def to_row_count(fraction: float) -> int:
            return max(math.ceil(fraction * profile.n), 1)

        self.groves = []
        groups = self.sharing(
            lambda c: (
                min(c["max_features"], profile.n_features),
                to_row_count(c["min_samples_leaf"]),
            )
        )
        for tree_params, indices in groups.items():
            group = [candidates[i] for i in indices]
            sizes, depths = (
                np.array([c[name] for c in group])
                for name in ("n_estimators", "max_depth")
            )
            min_splits, min_split_idx = np.unique(
                [to_row_count(c["min_samples_split"]) for c in group],
                return_inverse=True,
            )
            candidate_params = {
                "candidates": np.array(indices),
                "sizes": sizes,
                "depths": depths,
                "stops": min_split_idx,
            }
            self.groves.append(
                _TreeEnsemble(
                    candidate_params, profile.n_features, *tree_params, min_splits
                )
            )

    def prepare(self, block: Block) -> Block:
        if "sample" not in block.memo:
            block.memo["sample"] = self._bootstrap(block)
        return block

    def measure(self, block: Block) -> PartialSums:
        cache = self.prepare(block).memo
        histograms = (
            ensemble.measure(cache["sample"], cache) for ensemble in self._growing()
        )
        return PartialSums(
            chunk
            for histogram in histograms
            for chunk in histogram.pieces(NODES_PER_TASK)
        )

    def update(self, totals: PartialSums) -> None:
        chunks = iter(totals)
        for ensemble in self._growing():
            ensemble_chunks = [
                next(chunks) for _ in range(0, len(ensemble.labels), NODES_PER_TASK)
            ]
            ensemble.split(BestSplits(*map(np.concatenate, zip(*ensemble_chunks))))
        self.done = not self._growing()

    def parts(self) -> list[ModelPart]:
        target_scaling = np.array(
            [self.profile.y_mean, TARGET_STEP * self.profile.y_spread]
        )
        return [
            {**ensemble.arrays(), "edges": self.profile.edges, "target": target_scaling}
            for ensemble in self.groves
        ]

    @staticmethod
    def predict(part: ModelPart, x: np.ndarray) -> np.ndarray:
        bins = _bins(x, part["edges"])
        _, unique_idx, inverse_idx = np.unique(
            _codes(bins), return_index=True, return_inverse=True
        )
        flat_bins = bins[unique_idx].ravel()
        offsets = np.arange(len(unique_idx)) * bins.shape[1]
        nodes = np.arange(part["sizes"].max())[:, None].repeat(len(unique_idx), 1)
        predictions = np.empty((len(part["sizes"]), len(unique_idx)))
        for depth in range(1, part["depths"].max() + 1):
            goes_right = flat_bins.take(offsets + part["feature"].take(nodes)) > part[
                "cut"
            ].take(nodes)
            nodes = np.add(part["left_child"].take(nodes), goes_right, dtype=np.intp)
            for min_split_idx in np.unique(part["stops"][part["depths"] == depth]):
                candidate_mask = (part["depths"] == depth) & (
                    part["stops"] == min_split_idx
                )
                sizes = part["sizes"][candidate_mask, None]
                predictions[candidate_mask] = (
                    (np.arange(len(nodes)) < sizes)
                    / sizes
                    @ part["values"][min_split_idx].take(nodes)
                )
        y_mean, y_scale = part["target"]
        return (y_mean + y_scale * predictions).take(inverse_idx, axis=1).T

    def _growing(self) -> list[_TreeEnsemble]:
        return [ensemble for ensemble in self.groves if len(ensemble.labels)]

    def _bootstrap(self, block: Block) -> _BootstrapSample:
        bins = _bins(block.x, self.profile.edges)
        order = np.lexsort(bins.T)
        run_starts = runs(_codes(bins[order]))[0]
        y = np.round(
            (block.y[order] - self.profile.y_mean)
            / (TARGET_STEP * self.profile.y_spread)
        )
        n_trees = max(candidate["n_estimators"] for candidate in self.candidates)
        weights = _poisson_bootstrap_weights(block.ids[order], n_trees)
        batches = []
        batch_size = max(DRAWS_AT_ONCE // len(run_starts), 1)
        for first_tree in range(0, n_trees, batch_size):
            batch_weights = weights[first_tree : first_tree + batch_size]
            counts = np.array(
                [np.add.reduceat(w, run_starts, dtype=np.int32) for w in batch_weights]
            )
            targets = np.array(
                [np.add.reduceat(w * y, run_starts) for w in batch_weights]
            )
            tree, row = np.nonzero(counts)
            batches.append(
                _TreeBatchSample(
                    *map(_downcast_counts, (first_tree + tree, row, counts[tree, row])),
                    targets[tree, row],
                )
            )
        return _BootstrapSample(
            np.ascontiguousarray(bins[order[run_starts]].T), batches
        )


class _TreeEnsemble:
    """Trees that share `max_features` and `min_leaf`, with nodes numbered breadth-first.

    A right child directly follows its sibling, and a leaf points to itself. `open` lists the nodes that may still
    split, and `labels` seeds their feature sampling. `values` has one row per threshold in `min_splits`; descendants
    of a node too small to split inherit that node's mean.
    """

    def __init__(
        self,
        candidate_params: ModelPart,
        n_features: int,
        max_features: int,
        min_leaf: int,
        min_splits: np.ndarray,
    ):
        self.served = candidate_params
        self.n_features = n_features
        self.max_features = max_features
        self.min_leaf = min_leaf
        self.min_splits = min_splits[:, None]
        self.open = np.arange(candidate_params["sizes"].max())
        self.labels = splitmix64(self.open)
        self.values = np.zeros((len(min_splits), len(self.open)), np.float32)
        self.importance = np.zeros(n_features)
        self.splits: list[tuple[np.ndarray, ...]] = []
        self.routes: list[tuple[np.ndarray, ...]] = []

    def measure(self, sample: _BootstrapSample, cache: dict) -> NodeHistograms:
        """Build histograms for the open nodes. These are sorted by tree, so the batches' slots concatenate in order."""
        feature_order = self._draws()
        sums = [(np.zeros(0, np.intp), np.zeros(0), np.zeros(0))]
        for batch_idx, batch in enumerate(sample.stands):
            entry, node = self._locate(
                sample.bins, batch, cache.setdefault(batch_idx, {})
            )
            if len(entry):
                first, last = node.min(), node.max()
                histograms = self._sum_inputs(
                    sample.bins,
                    batch,
                    entry,
                    node - first,
                    feature_order[first : last + 1],
                )
                slots, counts, targets = map(np.concatenate, zip(*histograms))
                order = np.argsort(slots, kind="stable")
                slots += first * self.n_features * N_BINS
                sums.append(
                    (
                        _take_unchecked(slots, order),
                        _take_unchecked(counts, order),
                        _take_unchecked(targets, order),
                    )
                )
        histogram_params = (
            len(self.labels),
            self.n_features,
            self.max_features,
            self.min_leaf,
        )
        return NodeHistograms(*map(np.concatenate, zip(*sums)), *histogram_params)

    def split(self, cuts: BestSplits) -> None:
        """Grow the trees by one level, given the best split for each open node."""
        node_counts = cuts.counts.sum(1)
        if not self.routes:
            self.values[:] = cuts.targets.sum(1) / np.maximum(node_counts, 1)
        feature = self._draws()[np.arange(len(node_counts)), cuts.draw]
        parents = np.flatnonzero((cuts.gain > 0) & (node_counts >= self.min_splits[0]))
        children = self.values.shape[1] + np.arange(2 * len(parents))
        child_counts = cuts.counts[parents].ravel()
        means = (cuts.targets[parents] / cuts.counts[parents]).ravel()
        below_min_split = node_counts[parents].repeat(2) < self.min_splits
        values = np.where(
            below_min_split,
            self.values[:, self.open[parents].repeat(2)],
            means.astype(np.float32),
        )
        self.values = np.hstack([self.values, values])
        self.importance += np.bincount(
            feature[parents], cuts.gain[parents], self.n_features
        )
        self.splits.append(
            (
                self.open[parents],
                feature[parents],
                cuts.last_left_bin[parents],
                children[::2],
            )
        )

        at_max_depth = len(self.splits) >= self.served["depths"].max()
        can_split = (
            child_counts >= max(self.min_splits.min(), 2 * self.min_leaf)
        ) & ~at_max_depth
        child_idx = np.zeros((len(node_counts) + 1, 2), np.intp)
        child_idx[parents + 1] = (can_split * can_split.cumsum()).reshape(-1, 2)
        self.routes.append(
            (
                np.append(0, feature),
                np.append(np.uint8(0), cuts.last_left_bin),
                child_idx,
            )
        )
        child_seeds = np.column_stack(
            [self.labels[parents], ~self.labels[parents]]
        ).ravel()
        self.open, self.labels = children[can_split], splitmix64(child_seeds[can_split])

    def arrays(self) -> ModelPart:
        """Export the fitted trees as arrays."""
        n_nodes = self.values.shape[1]
        feature = np.zeros(n_nodes, np.int16)
        threshold = np.full(n_nodes, N_BINS, np.uint8)
        left_child = np.arange(n_nodes, dtype=np.int32)
        for nodes, *split in self.splits:
            feature[nodes], threshold[nodes], left_child[nodes] = split
        trees = {
            "feature": feature,
            "cut": threshold,
            "left_child": left_child,
            "values": self.values,
        }
        depths = np.minimum(self.served["depths"], len(self.splits)).astype(int)
        return {**self.served, **trees, "depths": depths, "importance": self.importance}

    def _draws(self) -> np.ndarray:
        return np.argsort(hash_to_uniforms(self.labels, self.n_features, SEED), axis=1)

    def _locate(
        self, bins: np.ndarray, batch: _TreeBatchSample, cache: dict
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries that reach an open node, and that node's index in `open`.

        Indices are 1-based during traversal. Entries that reach a leaf get the sentinel 0 and keep it at later levels.
        """
        if self not in cache:
            entry = np.flatnonzero(batch.tree < self.served["sizes"].max())
            cache[self] = 0, entry, batch.tree[: len(entry)] + np.intp(1)
        depth, entry, node = cache[self]
        entry = entry.astype(np.intp)
        node = node.astype(np.intp)
        row = _take_unchecked(batch.row, entry).astype(np.intp)
        for feature, threshold, child_idx in self.routes[depth:]:
            goes_right = _take_unchecked(
                bins, _take_unchecked(feature, node) * bins.shape[1] + row
            ) > _take_unchecked(threshold, node)
            node = _take_unchecked(child_idx, 2 * node + goes_right)
        active_idx = np.flatnonzero(node > 0)
        entry = _take_unchecked(entry, active_idx)
        node = _take_unchecked(node, active_idx)
        cache[self] = len(self.routes), _downcast_counts(entry), _downcast_counts(node)
        return entry, node - 1

    def _sum_inputs(
        self,
        bins: np.ndarray,
        batch: _TreeBatchSample,
        entry: np.ndarray,
        node: np.ndarray,
        feature_order: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield histogram slots with their counts and target sums, for one feature per node at a time.

        A feature that varies in this block also varies in the full training set, so once a node has `max_features`
        non-constant features, its remaining ones cannot be selected and are skipped.
        """
        n, offset = self.n_features, node * N_BINS
        row = _take_unchecked(batch.row, entry).astype(np.intp)
        count, target = _take_unchecked(batch.count, entry).astype(
            float
        ), _take_unchecked(batch.target, entry)
        if self.max_features == n:
            for feature_bins, rank in zip(bins, np.argsort(feature_order, axis=1).T):
                slots, *sums = sum_by_slot(
                    offset + _take_unchecked(feature_bins, row), count, target
                )
                nodes = slots // N_BINS
                yield slots + (nodes * (n - 1) + rank.take(nodes)) * N_BINS, *sums
            return
        n_varying = np.zeros(len(feature_order), int)
        for rank, feature_offsets in enumerate(feature_order.T * bins.shape[1]):
            if rank >= self.max_features:
                active_idx = np.flatnonzero((n_varying < self.max_features).take(node))
                node, offset, row, count, target = (
                    values.take(active_idx)
                    for values in (node, offset, row, count, target)
                )
            slots, *sums = sum_by_slot(
                offset
                + _take_unchecked(bins, _take_unchecked(feature_offsets, node) + row),
                count,
                target,
            )
            nodes = slots // N_BINS
            n_varying += np.bincount(nodes, minlength=len(feature_order)) > 1
            yield slots + (nodes * (n - 1) + rank) * N_BINS, *sums


def _poisson_bootstrap_weights(ids: np.ndarray, n_trees: int) -> np.ndarray:
    """Return the Poisson bootstrap weight of each row in each tree, with shape (n_trees, n_rows)."""
    weights = np.empty((n_trees, len(ids)), np.uint8)
    batch_size = max(DRAWS_AT_ONCE // n_trees, 1)
    for start in range(0, len(ids), batch_size):
        uniforms = hash_to_uniforms(ids[start : start + batch_size], n_trees, SEED)
        weights[:, start : start + batch_size] = sum(
            (uniforms > cdf).view(np.uint8) for cdf in _POISSON_CDF
        ).T
    return weights


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take `values` at `indices`, skipping NumPy's index validation. The indices must be in bounds."""
    return values.take(indices, mode="clip")


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _bins(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    inner_edges = edges[1:-1].T
    return np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(inner_edges, x.T)
        ]
    ).astype(np.uint8)


def _codes(bins: np.ndarray) -> np.ndarray:
    return bins @ splitmix64(np.arange(bins.shape[1]))
