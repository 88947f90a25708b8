"""Distributed k-NN mutual information estimation over all points of samples too large for a single task.

Each feature-target plane is partitioned into cells of about one block, and each axis into the same number of slabs
(range partitions). A point's k-NN radius is found by searching its own cell and any cells its neighbourhood overlaps.
Values within that radius are counted in the point's slab, or as the difference of two ranks if the range spans slabs.
Points are batched into arrays, so Spark shuffles one row per pair of blocks instead of several per point.

Partition boundaries are computed from sampled points (probes). They only affect load balancing, not the estimate.
"""

from __future__ import annotations

import pickle
import time
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.operators.blocks import Columns, map_blocks, matrix, vector
from windrow.operators.frames import derive, aggregate_by
from windrow.operators.point_search import (
    TIE_TOLERANCE_FACTOR,
    compute_self_knn_distances,
    find_nearest_points,
)

# Relative tolerance that shrinks a radius to exclude the neighbour on its boundary.
DISTANCE_TOLERANCE = 1e-15

LEAST_PROBES, LEAST_PROBES_PER_BLOCK = 1 << 14, 32

_MESSAGE_SCHEMA = "part int, seconds double, content binary"


def estimate_in_cells(points_df: DataFrame, k: int) -> DataFrame:
    """Return the k-NN mutual information `score` and search time in `seconds` per `sample` and feature `position`.

    Each row of `points_df` needs an `id`, a `block` index and coordinates `x`, with the target last. It also needs its
    sample's `n_blocks` and `n_rows`, and the `positions` in `x` of the features to score.
    """
    stride = f"greatest(1, n_rows DIV greatest({LEAST_PROBES}, {LEAST_PROBES_PER_BLOCK} * n_blocks))"
    probes_df = points_df.filter(f"pmod(xxhash64(id, 2), {stride}) = 0").select(
        "sample", "n_blocks", "positions", "x"
    )
    layouts_df = map_blocks(
        probes_df, ["sample", "n_blocks"], _build_layouts, "layouts binary"
    )
    block_layouts_df = derive(
        layouts_df, block="explode(sequence(0L, n_blocks - 1))"
    ).drop("n_blocks")
    combined_df = points_df.select("sample", "block", "x").unionByName(
        block_layouts_df, allowMissingColumns=True
    )
    messages_df = map_blocks(
        combined_df, ["sample", "block"], _deal, f"position int, {_MESSAGE_SCHEMA}"
    ).drop("block")
    for search in (_search_local_cell, _search_remote_cell):
        messages_df = _run_superstep(messages_df, partial(search, k + 1), timed=True)
    messages_df = _run_superstep(
        _run_superstep(messages_df, _build_range_queries), _count_in_slab
    )
    cell_scores_df = map_blocks(
        messages_df,
        ["sample", "position", "part"],
        partial(_cell_contribution, k),
        "score double, seconds double",
    )
    return aggregate_by(
        cell_scores_df,
        ["sample", "position"],
        score="sum(score)",
        seconds="sum(seconds)",
    )


def strict_radius(radius: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Shrink `radius` so that an inclusive range search around `values` excludes points on the original boundary."""
    return np.maximum(
        radius / TIE_TOLERANCE_FACTOR - DISTANCE_TOLERANCE * np.abs(values), 0
    )


class _KdNode(NamedTuple):
    """A node of a k-d tree whose leaves are cell IDs."""

    axis: int
    at: float
    below: _KdNode | int
    above: _KdNode | int


class _PartitionLayout(NamedTuple):
    """The partitioning of a plane: a k-d tree of `cells` and the slab boundaries (`borders`) of each axis."""

    cells: _KdNode | int
    borders: np.ndarray


class _Cell(NamedTuple):
    """A cell's points and their current k-NN radii.

    `unsettled` indexes the points that need a remote search, and `distances` holds their neighbour distances.
    """

    borders: np.ndarray
    points: np.ndarray
    radius: np.ndarray
    unsettled: np.ndarray
    distances: np.ndarray


class _RemoteQuery(NamedTuple):
    """A k-NN query for points whose neighbourhoods overlap another cell.

    `places` holds their indices into the `unsettled` array of the source cell, `home`.
    """

    home: int
    places: np.ndarray
    points: np.ndarray
    radius: np.ndarray


class _RangeQueries(NamedTuple):
    """A cell's `values` and range queries for one slab.

    Values whose range lies within the slab come first, with their radii in `reach`. For ranges that span slabs,
    `starts` and `stops` hold the range IDs and values of the endpoints that fall in this slab.
    """

    home: int
    values: np.ndarray
    reach: np.ndarray
    starts: tuple[np.ndarray, np.ndarray]
    stops: tuple[np.ndarray, np.ndarray]


class _RangeCounts(NamedTuple):
    """A slab's response to `_RangeQueries`.

    `crowding` is the sum of digamma(count) over the ranges within the slab. For ranges that span slabs, `starts` and
    `stops` hold the range IDs and the endpoints' ranks in this slab.
    """

    slab: int
    slab_size: int
    n_values: int
    crowding: float
    starts: tuple[np.ndarray, np.ndarray]
    stops: tuple[np.ndarray, np.ndarray]


def _run_superstep(
    messages_df: DataFrame, step: Callable[[int, list], Iterable], timed: bool = False
) -> DataFrame:
    """Apply `step` to each cell's or slab's incoming messages and emit the (part, content) pairs it yields."""

    def process_messages(key: dict, rows: pa.Table) -> Iterator[Columns]:
        contents = _deserialize_messages(rows)
        start_time = time.thread_time()
        if outgoing := list(step(key["_to"], contents)):
            yield _serialize_messages(
                outgoing,
                vector(rows, "seconds").sum()
                + timed * (time.thread_time() - start_time),
            )

    incoming_df = messages_df.withColumnRenamed("part", "_to")
    return map_blocks(
        incoming_df,
        ["sample", "position", "_to"],
        process_messages,
        _MESSAGE_SCHEMA,
        waves=2,
    ).drop("_to")


def _serialize_messages(
    messages: list[tuple[int, object]], seconds: float = 0.0
) -> Columns:
    destinations, contents = zip(*messages)
    return {
        "part": destinations,
        "seconds": np.full(len(messages), seconds / len(messages)),
        "content": [*map(pickle.dumps, contents)],
    }


def _deserialize_messages(rows: pa.Table) -> list:
    return [pickle.loads(content.as_buffer()) for content in rows["content"]]


def _split_by_type(contents: list, message_type: type) -> tuple:
    first_match = next(
        (content for content in contents if isinstance(content, message_type)), None
    )
    return first_match, [content for content in contents if content is not first_match]


def _build_layouts(key: dict, probes: pa.Table) -> Iterator[Columns]:
    x = matrix(probes)
    n_partitions = key["n_blocks"]
    layouts = {}
    for position in probes["positions"][0].as_py():
        points = x[:, [position, -1]]
        boundaries = np.sort(points, axis=0)[
            np.arange(1, n_partitions) * len(points) // n_partitions
        ].T
        layouts[position] = _PartitionLayout(
            _build_kd_tree(points, range(n_partitions)), boundaries
        )
    yield {"layouts": [pickle.dumps(layouts)]}


def _build_kd_tree(probes: np.ndarray, cell_ids: range) -> _KdNode | int:
    """Build a k-d tree, splitting each node on the axis with the larger interquartile range.

    This avoids splitting a dense cluster on an axis where its values are nearly equal.
    """
    if len(cell_ids) == 1 or not len(probes):
        return cell_ids[0]
    sorted_coords = np.sort(probes, axis=0)
    mid = len(cell_ids) // 2
    axis = int(
        (sorted_coords[3 * len(probes) // 4] - sorted_coords[len(probes) // 4]).argmax()
    )
    threshold = sorted_coords[len(probes) * mid // len(cell_ids), axis]
    is_below = probes[:, axis] < threshold
    return _KdNode(
        axis,
        threshold,
        _build_kd_tree(probes[is_below], cell_ids[:mid]),
        _build_kd_tree(probes[~is_below], cell_ids[mid:]),
    )


def _find_overlapping_cells(
    node: _KdNode | int, points: np.ndarray, radius: np.ndarray, rows: np.ndarray
) -> Iterator[tuple]:
    """Yield (cell ID, row indices) for each cell overlapped by the neighbourhoods of the points at `rows`.

    With a radius of 0, each point matches only the cell that contains it.
    """
    if not len(rows):
        return
    if not isinstance(node, _KdNode):
        yield node, rows
        return
    offset = points[rows, node.axis] - node.at
    radii = radius[rows]
    yield from _find_overlapping_cells(node.below, points, radius, rows[offset < radii])
    yield from _find_overlapping_cells(
        node.above, points, radius, rows[-offset <= radii]
    )


def _deal(key: dict, block: pa.Table) -> Iterator[Columns]:
    """Route a block's points to their cells, and send the layout to the cell with the same ID as the block."""
    layouts = pickle.loads(block["layouts"].drop_null()[0].as_py())
    rows = block.select(["x"]).drop_null()
    x = matrix(rows) if rows.num_rows else None
    for position, layout in layouts.items():
        outgoing = [(key["block"], layout)]
        if x is not None:
            points = x[:, [position, -1]]
            assignments = _find_overlapping_cells(
                layout.cells, points, np.zeros(len(points)), np.arange(len(points))
            )
            outgoing += [(cell_id, points[indices]) for cell_id, indices in assignments]
        yield _serialize_messages(outgoing) | {
            "position": np.full(len(outgoing), position)
        }


def _search_local_cell(
    k: int, home: int, contents: list
) -> Iterator[tuple[int, _Cell | _RemoteQuery]]:
    layout, batches = _split_by_type(contents, _PartitionLayout)
    if not batches:
        return
    points = np.concatenate(batches)
    distances = compute_self_knn_distances(points, k, "chebyshev")
    radius = distances[:, -1].copy()
    overlaps = _find_overlapping_cells(
        layout.cells, points, radius, np.arange(len(points))
    )
    remote_overlaps = [(cell_id, rows) for cell_id, rows in overlaps if cell_id != home]
    pending_rows = np.unique(
        np.concatenate([np.zeros(0, int), *(rows for _, rows in remote_overlaps)])
    )
    yield home, _Cell(
        layout.borders, points, radius, pending_rows, distances[pending_rows]
    )
    for cell_id, rows in remote_overlaps:
        yield cell_id, _RemoteQuery(
            home, np.searchsorted(pending_rows, rows), points[rows], radius[rows]
        )


def _search_remote_cell(
    k: int, number: int, contents: list
) -> Iterator[tuple[int, tuple]]:
    cell, queries = _split_by_type(contents, _Cell)
    if cell is None:
        return
    yield number, cell
    if queries:
        source_ids, indices, points, radii = zip(*queries)
        distances = find_nearest_points(
            cell.points, np.concatenate(points), k, "chebyshev", np.concatenate(radii)
        )[1]
        yield from zip(
            source_ids,
            zip(indices, np.split(distances, np.cumsum([*map(len, indices)])[:-1])),
        )


def _build_range_queries(
    home: int, contents: list
) -> Iterator[tuple[int, _RangeQueries]]:
    """Merge remote search results into the cell's radii and emit range queries for each slab.

    Every cell queries every slab so that it receives all slab sizes. Slab IDs are consecutive across both axes.
    """
    cell, responses = _split_by_type(contents, _Cell)
    for indices, distances in responses:
        cell.distances[indices] = np.sort(
            np.hstack([cell.distances[indices], distances])
        )[:, : cell.distances.shape[1]]
    cell.radius[cell.unsettled] = cell.distances[:, -1]
    for axis, (values, boundaries) in enumerate(zip(cell.points.T, cell.borders)):
        radii, n_slabs = strict_radius(cell.radius, values), len(boundaries) + 1
        start_slab, point_slab, stop_slab = (
            np.searchsorted(boundaries, values + sign * radii, "right")
            for sign in (-1, 0, 1)
        )
        spanning_rows = np.flatnonzero(start_slab != stop_slab)
        starts, stops = (
            values[spanning_rows] + sign * radii[spanning_rows] for sign in (-1, 1)
        )
        buckets = _group_indices(
            2 * point_slab + (start_slab != stop_slab), 2 * n_slabs
        )
        endpoints = zip(
            _group_indices(start_slab[spanning_rows], n_slabs),
            _group_indices(stop_slab[spanning_rows], n_slabs),
        )
        for slab, (contained, spanning, (start_ids, stop_ids)) in enumerate(
            zip(buckets[::2], buckets[1::2], endpoints), axis * n_slabs
        ):
            slab_values = values[np.append(contained, spanning)]
            yield slab, _RangeQueries(
                home,
                slab_values,
                radii[contained],
                (start_ids, starts[start_ids]),
                (stop_ids, stops[stop_ids]),
            )


def _group_indices(group_ids: np.ndarray, n_groups: int) -> list[np.ndarray]:
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(n_groups)), kind="stable"
    ).astype(np.int32)
    return np.split(order, np.bincount(group_ids, minlength=n_groups).cumsum()[:-1])


def _count_in_slab(
    slab: int, contents: list[_RangeQueries]
) -> Iterator[tuple[int, _RangeCounts]]:
    coords = np.sort(np.concatenate([queries.values for queries in contents]))
    for home, values, radii, (start_ids, starts), (stop_ids, stops) in contents:
        centres = values[: len(radii)]
        digamma_sum = _digamma(
            np.searchsorted(coords, centres + radii, "right")
            - np.searchsorted(coords, centres - radii)
        ).sum()
        ranks = (start_ids, np.searchsorted(coords, starts)), (
            stop_ids,
            np.searchsorted(coords, stops, "right"),
        )
        yield home, _RangeCounts(slab, len(coords), len(values), digamma_sum, *ranks)


def _cell_contribution(k: int, _key: dict, rows: pa.Table) -> Iterator[Columns]:
    """Compute one cell's contribution to the mutual information estimate."""
    responses = sorted(_deserialize_messages(rows), key=lambda counts: counts.slab)
    score = 0.0
    for slabs in (responses[: len(responses) // 2], responses[len(responses) // 2 :]):
        spanning_counts = np.zeros(
            sum(len(counts.starts[0]) for counts in slabs), np.int64
        )
        n = 0
        for counts in slabs:
            for sign, (range_ids, ranks) in ((-1, counts.starts), (1, counts.stops)):
                spanning_counts[range_ids] += sign * (n + ranks)
            n += counts.slab_size
        digamma_sum = _digamma(spanning_counts).sum() + sum(
            counts.crowding for counts in slabs
        )
        score += (
            sum(counts.n_values for counts in slabs) * (_digamma(n) + _digamma(k)) / 2
            - digamma_sum
        ) / n
    yield {"score": [score], "seconds": [vector(rows, "seconds").sum()]}


def _digamma(count: np.ndarray | int) -> np.ndarray:
    """Approximate digamma to about 1e-9 using the asymptotic series at `count + 8` and the recurrence relation."""
    x = count + 8.0
    correction = sum(1 / (count + i) for i in range(8))
    return (
        np.log(x)
        - 1 / (2 * x)
        - (1 - (0.1 - 1 / (21 * x * x)) / (x * x)) / (12 * x * x)
        - correction
    )
