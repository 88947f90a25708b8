"""Exact nearest-neighbour search within one block. `neighbours` partitions the data and merges the block results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Round distances to this many bits so that mathematically equal ones tie despite floating-point error.
DISTANCE_BITS = 40
TIE_TOLERANCE_FACTOR = 1 + 2.0 ** (2 - DISTANCE_BITS)

_EXTRA_POINTS_PER_LEAF = 24
_DISTANCES_PER_CHUNK = 1 << 17

# Tighten a known search radius only if it covers more than this many leaves per query on average.
_MAX_LEAVES_PER_QUERY = 8


def find_nearest_points(
    points: np.ndarray,
    queries: np.ndarray,
    k: int,
    metric: str,
    max_distances: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and distances of up to `k` nearest points per query, breaking ties by lowest index.

    `metric` is 'euclidean', 'manhattan' or 'chebyshev'. If given, `max_distances` limits each query's search radius,
    and unfilled result slots have an infinite distance.
    """
    return PointIndex(points, k, metric).nearest(queries, max_distances)


def compute_self_knn_distances(points: np.ndarray, k: int, metric: str) -> np.ndarray:
    """Return the `find_nearest_points` distances of `points` to themselves, padded to `k` with infinity.

    Points in a leaf are close together, so they traverse the tree as one bounding box. No tie-breaking is needed.
    """
    tree = _KDTree(np.ascontiguousarray(points.T), k, metric)
    distances = np.empty((tree.members.size, k))
    chunk_size = max(_DISTANCES_PER_CHUNK // tree.members.shape[1] ** 2, 1)
    for leaf_ids in np.split(
        np.arange(len(tree.members)), range(chunk_size, len(tree.members), chunk_size)
    ):
        distances[tree.members[leaf_ids].ravel()] = tree.distances_from(leaf_ids)
    return round_distances(distances[: len(points)])


class PointIndex:
    """Reusable index for running `find_nearest_points` on multiple query batches."""

    def __init__(self, points: np.ndarray, k: int, metric: str):
        self._kept = _without_surplus_copies(points, k)
        self._tree = _KDTree(
            np.ascontiguousarray(points[self._kept].T), min(k, len(self._kept)), metric
        )

    def nearest(
        self, queries: np.ndarray, max_distances: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of each query's nearest points."""
        tree, k = self._tree, self._tree.k
        max_distances = (
            np.full(len(queries), np.inf) if max_distances is None else max_distances
        )
        rows = np.empty((len(queries), k), np.int64)
        distances = np.empty((len(queries), k))
        start, chunk_size = 0, 64
        while start < len(queries):
            chunk = slice(start, start + chunk_size)
            coords = np.ascontiguousarray(queries[chunk].T)
            radius = TIE_TOLERANCE_FACTOR * np.fmin(
                tree.radius(coords), max_distances[chunk]
            )
            query_idx, row_idx, distance, n_compared = tree.points_within(
                coords, radius, *tree.leaves_within(coords, radius)
            )
            rows[chunk], distances[chunk] = _select_top_k(
                query_idx, row_idx, round_distances(distance), radius, k
            )
            start = start + chunk_size
            chunk_size = int(
                np.clip(chunk_size * _DISTANCES_PER_CHUNK // (n_compared + 1), 16, 2048)
            )
        return self._kept[rows], distances

    def improve(
        self,
        queries: np.ndarray,
        point_ids: np.ndarray,
        rows: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        """Merge the indexed points, identified by `point_ids`, into full top-k lists of other points, in place."""
        tree, k = self._tree, rows.shape[1]
        chunk_size = max(_DISTANCES_PER_CHUNK // (k + _EXTRA_POINTS_PER_LEAF), 1)
        for start in range(0, len(queries), chunk_size):
            chunk = slice(start, start + chunk_size)
            coords = np.ascontiguousarray(queries[chunk].T)
            max_radius = TIE_TOLERANCE_FACTOR * distances[chunk, -1]
            radius = max_radius
            probes = tree.leaves_within(
                coords, max_radius, _MAX_LEAVES_PER_QUERY * len(max_radius)
            )
            if probes is None:
                radius = np.fmin(TIE_TOLERANCE_FACTOR * tree.radius(coords), max_radius)
                probes = tree.leaves_within(coords, radius)
            query_idx, row_idx, distance, _ = tree.points_within(
                coords, radius, *probes
            )
            n_hits = np.bincount(query_idx)
            changed = np.flatnonzero(n_hits)
            local_idx = np.arange(len(changed))
            global_idx = start + changed
            query_idx = np.append(
                local_idx.repeat(k), local_idx.repeat(n_hits[changed])
            )
            row_idx = np.append(rows[global_idx], point_ids[self._kept[row_idx]])
            distance = np.append(distances[global_idx], distance)
            rows[global_idx], distances[global_idx] = _select_top_k(
                query_idx, row_idx, round_distances(distance), max_radius[changed], k
            )


class IncrementalPointIndex:
    """A `PointIndex` for each of the ascending `steps`, with points active from their `first_steps` onwards.

    A query that already has `k` neighbours is compared only with the points added at each step.
    """

    def __init__(
        self,
        points: np.ndarray,
        first_steps: np.ndarray,
        steps: Sequence[int],
        k: int,
        metric: str,
    ):
        self._points = points
        self._first_steps = first_steps
        self._k = k
        self._metric = metric
        self._steps = [step for step in steps if step >= first_steps.min()]
        self._indexes: dict[tuple[int, int], tuple[PointIndex, np.ndarray]] = {}

    def nearest(
        self, queries: np.ndarray, first_steps: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (step, row indices, distances) for the active queries. `queries` must be sorted by `first_steps`."""
        rows = np.zeros((0, 0), np.int64)
        distances = np.zeros((0, 0))
        prev_step = 0
        for step in self._steps:
            n_reused = len(rows) if rows.shape[1] == self._k else 0
            index, point_ids = self._added(0, step)
            new_rows, new_distances = index.nearest(
                queries[n_reused : np.searchsorted(first_steps, step, "right")]
            )
            rows = (
                np.vstack([rows, point_ids[new_rows]])
                if n_reused
                else point_ids[new_rows]
            )
            distances = (
                np.vstack([distances, new_distances]) if n_reused else new_distances
            )
            if n_reused and self._first_steps[point_ids].max() > prev_step:
                index, point_ids = self._added(prev_step, step)
                index.improve(
                    queries[:n_reused], point_ids, rows[:n_reused], distances[:n_reused]
                )
            prev_step = step
            if len(rows):
                yield step, rows, distances

    def _added(self, from_step: int, to_step: int) -> tuple[PointIndex, np.ndarray]:
        """Return the cached index and row indices of the points added in the range (`from_step`, `to_step`]."""
        if (from_step, to_step) not in self._indexes:
            point_ids = np.flatnonzero(
                (from_step < self._first_steps) & (self._first_steps <= to_step)
            )
            self._indexes[from_step, to_step] = (
                PointIndex(self._points[point_ids], self._k, self._metric),
                point_ids,
            )
        return self._indexes[from_step, to_step]


def round_distances(distances: np.ndarray) -> np.ndarray:
    """Round non-negative doubles to `DISTANCE_BITS` mantissa bits, excluding the implicit leading bit."""
    dropped_bits = np.finfo(np.float64).nmant - DISTANCE_BITS
    return (
        (distances.view(np.int64) + (1 << dropped_bits - 1))
        >> dropped_bits
        << dropped_bits
    ).view(np.float64)


class _KDTree:
    """Balanced, array-backed k-d tree with vectorised query traversal. Coordinates have shape (n_axes, n_points)."""

    def __init__(self, coords: np.ndarray, k: int, metric: str):
        self.k = k
        self.metric = metric
        n = coords.shape[1]
        n_leaves = 1 << (-(-n // (k + _EXTRA_POINTS_PER_LEAF)) - 1).bit_length()
        n_padded = n_leaves * -(-n // n_leaves)
        coords = np.hstack(
            [coords, coords[:, np.linspace(0, n - 1, n_padded - n, dtype=int)]]
        )
        members = np.arange(n_padded)[None, :]
        self.splits = []
        while len(members) < n_leaves:
            half = members.shape[1] // 2
            split_axis = (
                coords.take(members[:, :: max(half // 16, 1)], axis=1).var(2).argmax(0)
            )
            split_order = np.argpartition(
                coords.take(members + n_padded * split_axis[:, None]), half, axis=1
            )
            members = np.take_along_axis(members, split_order, 1)
            self.splits.append((split_axis, coords[split_axis, members[:, half]]))
            members = members.reshape(-1, half)

        self.members = members
        self.leaves = coords.take(members, axis=1)
        self.boxes = []
        low, high = self.leaves.min(2), self.leaves.max(2)
        for _ in self.splits:
            self.boxes.insert(0, (low, high))
            low = np.minimum(low[:, ::2], low[:, 1::2])
            high = np.maximum(high[:, ::2], high[:, 1::2])
        # Leaves are padded to equal size. Set the padding to NaN so it never falls within a search radius.
        self.leaves[:, members >= n] = np.nan

    def radius(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's k-th distance, using the points of the small subtree containing it."""
        n_axes, n = queries.shape
        node, subtrees = np.zeros(n, np.intp), self.leaves.reshape(n_axes, 1, -1)
        for split_axis, split_value in self.splits:
            if subtrees.shape[2] < 2 * n_axes * (self.k + 6):
                break
            node = 2 * node + (
                queries[split_axis.take(node), np.arange(n)] >= split_value.take(node)
            )
            subtrees = subtrees.reshape(n_axes, 2 * subtrees.shape[1], -1)
        deltas = (
            coords.take(node, axis=0) - query_coords[:, None]
            for coords, query_coords in zip(subtrees, queries)
        )
        return np.sort(_compute_norm(deltas, self.metric), axis=1)[:, self.k - 1]

    def leaves_within(
        self, queries: np.ndarray, radius: np.ndarray, max_pairs: float = np.inf
    ) -> tuple | None:
        """Return (query, leaf) indices for bounding boxes within the query's radius, or None if over `max_pairs`."""
        query_idx = np.arange(len(radius))
        node = np.zeros(len(radius), np.intp)
        for low, high in self.boxes:
            query_idx = query_idx.repeat(2)
            node = (2 * node).repeat(2)
            node[1::2] += 1
            coords = queries.take(query_idx, axis=1)
            deltas = (
                np.minimum(
                    np.maximum(coords, low.take(node, axis=1)), high.take(node, axis=1)
                )
                - coords
            )
            hits = np.flatnonzero(
                _compute_norm(deltas, self.metric) <= radius.take(query_idx)
            )
            if len(hits) > max_pairs:
                return None
            query_idx = query_idx.take(hits)
            node = node.take(hits)
        return query_idx, node

    def points_within(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        query_idx: np.ndarray,
        node: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Scan leaves for points within `radius`. Return query indices, row indices, distances and comparison count."""
        deltas = (
            coords.take(node, axis=0) - query_coords.take(query_idx)[:, None]
            for coords, query_coords in zip(self.leaves, queries)
        )
        distances = _compute_norm(deltas, self.metric)
        hits = np.flatnonzero(distances <= radius.take(query_idx)[:, None])
        pair_idx = hits // distances.shape[1]
        rows = self.members.take(
            hits + distances.shape[1] * (node.take(pair_idx) - pair_idx)
        )
        return query_idx.take(pair_idx), rows, distances.take(hits), distances.size

    def distances_from(self, leaf_ids: np.ndarray) -> np.ndarray:
        """Return the `k` smallest distances per point in the given leaves, searching its own leaf, then nearby ones."""
        coords = self.leaves.take(leaf_ids, axis=1)
        leaf_size = self.members.shape[1]
        k = self.k
        pairwise = _compute_norm(
            (values[:, :, None] - values[:, None, :] for values in coords), self.metric
        ).reshape(-1, leaf_size)
        pairwise.sort(axis=1)
        top_k = np.full((len(pairwise), k), np.inf)
        top_k[:, :leaf_size] = np.fmin(pairwise[:, :k], np.inf)
        max_radius = np.where(
            top_k[:, -1] > 0, TIE_TOLERANCE_FACTOR * top_k[:, -1], np.nan
        ).reshape(-1, leaf_size)
        box_idx, node = self._leaves_touching(
            np.fmin.reduce(coords - max_radius, 2),
            np.fmax.reduce(coords + max_radius, 2),
        )
        box_idx, node = (
            indices[leaf_ids.take(box_idx) != node] for indices in (box_idx, node)
        )

        chunk_size = max(_DISTANCES_PER_CHUNK // (2 * leaf_size), 1)
        for start in range(0, len(node), chunk_size):
            sources, targets, radius = (
                box_idx[start : start + chunk_size],
                node[start : start + chunk_size],
                top_k[:, -1].copy(),
            )
            query_coords, (low, high) = coords.take(sources, axis=1), (
                bound[:, targets, None] for bound in self.boxes[-1]
            )
            box_distances = _compute_norm(
                np.minimum(np.maximum(query_coords, low), high) - query_coords,
                self.metric,
            )
            pair_idx, member_idx = np.nonzero(
                box_distances < radius.reshape(-1, leaf_size).take(sources, axis=0)
            )
            probes = sources.take(pair_idx) * leaf_size + member_idx, targets.take(
                pair_idx
            )
            query_idx, row_idx, distance, _ = self.points_within(
                coords.reshape(len(coords), -1), radius, *probes
            )
            top_k = np.sort(
                np.hstack(
                    [top_k, _select_top_k(query_idx, row_idx, distance, radius, k)[1]]
                ),
                axis=1,
            )[:, :k]
        return top_k

    def _leaves_touching(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (box, leaf) indices for every leaf whose bounding box intersects one of the given boxes."""
        box_idx = np.arange(lows.shape[1])
        node = np.zeros(lows.shape[1], np.intp)
        for low, high in self.boxes:
            box_idx = box_idx.repeat(2)
            node = (2 * node).repeat(2)
            node[1::2] += 1
            intersects = (
                (low[:, node] <= highs[:, box_idx])
                & (lows[:, box_idx] <= high[:, node])
            ).all(0)
            box_idx = box_idx[intersects]
            node = node[intersects]
        return box_idx, node


def _select_top_k(
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    distance: np.ndarray,
    radius: np.ndarray,
    k: int,
) -> tuple:
    """Select each query's top `k` by distance and row. Sorts by an approximate key, then re-sorts only ties exactly."""
    sort_key = query_idx + distance / (2 * radius.take(query_idx) + 1e-300)
    order = np.argsort(sort_key)
    sort_key = sort_key.take(order)
    equals_next = sort_key[1:] == sort_key[:-1]
    tied = np.flatnonzero(np.append(equals_next, False) | np.append(False, equals_next))
    tied_hits = order[tied]
    order[tied] = tied_hits[
        np.lexsort((row_idx[tied_hits], distance[tied_hits], sort_key[tied]))
    ]
    counts = np.bincount(query_idx, minlength=len(radius))[:, None]
    positions = np.where(
        np.arange(k) < counts, counts.cumsum(0) - counts + np.arange(k), len(order)
    )
    return (
        np.append(row_idx[order], 0)[positions],
        np.append(distance[order], np.inf)[positions],
    )


def _without_surplus_copies(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first `k` occurrences of each point, since later duplicates can never be selected."""
    first_axis = np.sort(points[:, 0])
    if not (first_axis[k:] == first_axis[:-k]).any():
        return np.arange(len(points))
    order = np.lexsort(points.T)
    is_excess_duplicate = (points[order[k:]] == points[order[:-k]]).all(1)
    return np.sort(np.concatenate([order[:k], order[k:][~is_excess_duplicate]]))


def _compute_norm(deltas: Iterable[np.ndarray], metric: str) -> np.ndarray:
    """Compute vector norms from per-axis components. Overwrites the input arrays."""
    transform = np.square if metric == "euclidean" else np.abs
    combine = np.maximum if metric == "chebyshev" else np.add
    total = None
    for delta in deltas:
        transform(delta, out=delta)
        total = delta if total is None else combine(total, delta, out=total)
    return np.sqrt(total, out=total) if metric == "euclidean" else total
