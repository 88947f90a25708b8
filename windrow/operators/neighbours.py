"""Exact k-nearest-neighbour join within groups of any size, without a cross join.

A group that fits in one block is searched in a single task. Larger groups are partitioned by quantiles into spatial
cells of about one block each. Every query first searches its home cell, and is resolved unless its k-th neighbour is
farther away than the cell boundary. Pending queries also search the cells whose bounding box is within that distance.

Training sets that grow incrementally reuse the same cells, so their rows are shuffled once for all steps.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from windrow.operators.blocks import (
    Columns,
    count_blocks,
    columns_ddl,
    map_blocks,
    matrix,
    split_by_size,
    vector,
)
from windrow.operators.cells import FAN_OUT, SpatialPartitions
from windrow.operators.frames import derive
from windrow.operators.lookup import attach
from windrow.operators.point_search import IncrementalPointIndex, PointIndex
from windrow.runtime import materialise


class Neighbours(NamedTuple):
    """The `id`, distance and `y` of the matched training rows, as matrices with one row per query, nearest first."""

    ids: np.ndarray
    distances: np.ndarray
    values: np.ndarray


NeighbourCallback = Callable[[dict, pa.Table, Neighbours], Iterable[Columns]]

# State of a pending query: step, home cell, k-th distance in that cell, search distance and partial neighbour lists.
_PENDING_QUERY_FIELDS = {
    "_step": "int",
    "_home": "bigint",
    "_radius": "double",
    "_reach": "double",
}
_NEIGHBOUR_LIST_FIELDS = {
    "_ids": "array<bigint>",
    "_distances": "array<double>",
    "_values": "array<double>",
}
_NO_HOME_CELL = -1

# A block's queries are processed in batches of roughly this many neighbours in total.
MAX_NEIGHBOURS_PER_BATCH = 1 << 19


def neighbour_join(
    df: DataFrame,
    keys: Sequence[str],
    finish: NeighbourCallback,
    schema: str,
    n_exact: int | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Find the nearest `is_train` rows for each `is_scored` row within its group, breaking ties by lowest id.

    Args:
        df: Input with `id`, the coordinates `x`, a value `y` and both flags. If it has a `seconds` column, each
            query's share of the search time is added to it.
        keys: Grouping columns. Must include `n_neighbors` and `metric`, which can therefore vary by group.
        finish: Callback that converts a batch of queries and their `Neighbours` to output rows. It runs in the task
            that resolves them, so long neighbour lists are reduced to predictions or error sums before leaving Python.
        schema: Schema of the `finish` output. The result contains `keys` plus these columns.
        n_exact: Enables approximate search. Other cells are searched only if they can change the first `n_exact`
            neighbours, so those remain exact and the rest nearly always are.
        most_rows: Known upper bound on group size, as in `split_by_size`.
    """

    def search_group(key: dict, block: pa.Table) -> Iterator[Columns]:
        for queries, neighbours in search_block(key, block):
            yield from finish(key, queries, neighbours)

    groups = split_by_size(df, keys, most_rows)
    small_results = groups.map_small(keys, search_group, schema, waves=2)
    if groups.large is None:
        return small_results
    cells = SpatialPartitions(
        derive(groups.large.drop("block"), first_step="1"), keys, groups.most_blocks
    )
    return small_results.unionByName(search_cells(cells, finish, schema, n_exact))


def list_neighbours(
    df: DataFrame, keys: Sequence[str], k: int, n_exact: int | None = None
) -> DataFrame:
    """Return each test row's `k` nearest training rows by Euclidean distance, one row per `id` and `rank`."""

    def explode_neighbours(
        _key: dict, queries: pa.Table, neighbours: Neighbours
    ) -> Iterator[Columns]:
        n_found = neighbours.ids.shape[1]
        yield {
            "id": vector(queries, "id").repeat(n_found),
            "rank": np.tile(np.arange(1, n_found + 1), queries.num_rows),
            "neighbour_id": neighbours.ids.ravel(),
            "distance": neighbours.distances.ravel(),
            "neighbour_y": neighbours.values.ravel(),
        }

    input_df = df.selectExpr(
        *keys,
        f"{k} AS n_neighbors",
        "'euclidean' AS metric",
        "id",
        "x",
        "y",
        "is_train",
        "NOT is_train AS is_scored",
    )
    schema = (
        "id bigint, rank int, neighbour_id bigint, distance double, neighbour_y double"
    )
    neighbours_df = neighbour_join(
        input_df, [*keys, "n_neighbors", "metric"], explode_neighbours, schema, n_exact
    )
    return neighbours_df.drop("n_neighbors", "metric")


def search_block(
    key: dict, block: pa.Table, point_flag: str = "is_train"
) -> Iterator[tuple[pa.Table, Neighbours]]:
    """Yield query batches with their neighbours within the block, or nothing if it has no queries or no points."""
    points = block.select(["id", "x", "y"]).filter(block[point_flag]).sort_by("id")
    all_queries = block.filter(block["is_scored"]).sort_by("id")
    if not (points.num_rows and all_queries.num_rows):
        return
    start_time = time.thread_time()
    index = PointIndex(matrix(points), key["n_neighbors"], key["metric"])
    for queries in _batches(all_queries, min(key["n_neighbors"], points.num_rows)):
        max_distances = (
            vector(queries, "_radius") if "_radius" in block.column_names else None
        )
        rows, distances = index.nearest(matrix(queries), max_distances)
        if "seconds" in queries.column_names:
            seconds = pc.add(
                queries["seconds"], (time.thread_time() - start_time) / queries.num_rows
            )
            queries = queries.drop_columns("seconds").append_column("seconds", seconds)
        yield queries, Neighbours(
            vector(points, "id")[rows], distances, vector(points, "y")[rows]
        )
        start_time = time.thread_time()


def search_steps(
    key: dict, block: pa.Table, steps: Sequence[int], point_flag: str = "is_train"
) -> Iterator[tuple[int, pa.Table, Neighbours]]:
    """Like `search_block`, for each of the ascending `steps`. A row is active from its `first_step` onwards."""
    if len(steps) == 1:
        active_rows = block.filter(vector(block, "first_step") <= steps[0])
        yield from (
            (steps[0], *batch) for batch in search_block(key, active_rows, point_flag)
        )
        return
    points = (
        block.select(["id", "x", "y", "first_step"])
        .filter(block[point_flag])
        .sort_by("id")
    )
    all_queries = block.filter(block["is_scored"]).sort_by(
        [("first_step", "ascending"), ("id", "ascending")]
    )
    if not (points.num_rows and all_queries.num_rows):
        return
    index = IncrementalPointIndex(
        matrix(points),
        vector(points, "first_step"),
        steps,
        key["n_neighbors"],
        key["metric"],
    )
    ids = vector(points, "id")
    values = vector(points, "y")
    for queries in _batches(all_queries, min(key["n_neighbors"], points.num_rows)):
        for step, rows, distances in index.nearest(
            matrix(queries), vector(queries, "first_step")
        ):
            yield step, queries.slice(0, len(rows)), Neighbours(
                ids[rows], distances, values[rows]
            )


def search_cells(
    cells: SpatialPartitions,
    finish: NeighbourCallback,
    schema: str,
    n_exact: int | None = None,
    n_steps: int = 1,
) -> DataFrame:
    """Search each query's home cell, then other cells in range, and merge the pending queries' neighbour lists.

    Rows are active from their `first_step` through `n_steps`. The key passed to `finish` includes the `step`.
    """
    keys = cells.keys
    block_keys = [*cells.cell_keys, "block"]
    query_cols = [
        name
        for name in cells.queries.columns
        if name not in (*cells.cell_keys, "_margin")
    ]

    def with_step(step: int, queries: pa.Table) -> dict:
        return {
            **{name: queries[name] for name in query_cols},
            "_step": pa.repeat(step, queries.num_rows),
        }

    def search_home_cell(key: dict, block: pa.Table) -> Iterator[Columns]:
        steps = []
        for step in range(1, n_steps + 1):
            is_active = vector(block, "first_step") <= step
            if (
                n_steps > 1
                and (is_active & vector(block, "_is_point")).sum() < key["n_neighbors"]
            ):
                queries = block.filter(is_active & vector(block, "is_scored"))
                yield {
                    "_home": np.full(queries.num_rows, _NO_HOME_CELL),
                    **with_step(step, queries),
                }
            else:
                steps.append(step)
        for step, queries, neighbours in search_steps(key, block, steps, "_is_point"):
            yield from resolve_or_defer({"step": step} | key, step, queries, neighbours)

    def resolve_or_defer(
        key: dict, step: int, queries: pa.Table, neighbours: Neighbours
    ) -> Iterator[Columns]:
        has_k_neighbours = neighbours.ids.shape[1] == key["n_neighbors"]
        bounds = (
            neighbours.distances
            if has_k_neighbours
            else np.full_like(neighbours.distances, np.inf)
        )
        radius = bounds[:, -1]
        search_distance = bounds[:, :n_exact][:, -1]
        is_resolved = search_distance < vector(queries, "_margin")
        if is_resolved.any():
            yield from finish(
                key,
                queries.filter(is_resolved),
                Neighbours(*(arr[is_resolved] for arr in neighbours)),
            )
        search_state = {
            "_home": np.full(len(radius), key["_cell"]),
            "_radius": radius,
            "_reach": search_distance,
        }
        pending_mask = np.broadcast_to(~is_resolved[:, None], neighbours.ids.shape)
        yield _to_neighbour_lists(
            pa.table(with_step(step, queries) | search_state), neighbours, pending_mask
        )

    def search_other_cell(key: dict, block: pa.Table) -> Iterator[Columns]:
        is_point = vector(block, "_is_point")
        steps = vector(block, "_step")
        for step in np.unique(steps[~is_point]):
            active_rows = block.filter(
                np.where(is_point, vector(block, "first_step") <= step, steps == step)
            )
            for queries, neighbours in search_block(key, active_rows, "_is_point"):
                yield _to_neighbour_lists(
                    queries,
                    neighbours,
                    neighbours.distances <= vector(queries, "_radius")[:, None],
                )

    def merge_results(key: dict, block: pa.Table) -> Iterable[Columns]:
        return finish(
            {"step": key["_step"]} | key,
            *_merge_neighbour_lists(block, key["n_neighbors"]),
        )

    output_cols = StructType.fromDDL(schema).fieldNames()
    state_ddl = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (_PENDING_QUERY_FIELDS | _NEIGHBOUR_LIST_FIELDS).items()
    )
    combined_ddl = f"{schema}, {columns_ddl(cells.queries, (name for name in query_cols if name not in output_cols))}, {state_ddl}"
    first_pass = materialise(
        map_blocks(
            cells.meet(cells.queries),
            block_keys,
            search_home_cell,
            combined_ddl,
            waves=4,
        )
    )

    pending = first_pass.filter(f"_home != {_NO_HOME_CELL}").select(
        *keys, *query_cols, *_PENDING_QUERY_FIELDS, *_NEIGHBOUR_LIST_FIELDS
    )
    probes = materialise(cells.visits(pending.drop(*_NEIGHBOUR_LIST_FIELDS)))
    second_pass = map_blocks(
        cells.meet(probes),
        block_keys,
        search_other_cell,
        f"{columns_ddl(probes, query_cols)}, {state_ddl}",
        waves=4,
    )
    candidates = pending.unionByName(second_pass.drop("_cell", "block"))
    bucketed = attach(
        candidates,
        count_blocks(pending, [*keys, "_step"], fill=1 / FAN_OUT),
        [*keys, "_step"],
    )
    bucketed = derive(bucketed, block="pmod(xxhash64(id), n_blocks)")
    merged = map_blocks(
        bucketed, [*keys, "_step", "block"], merge_results, schema, waves=2
    )
    results = (
        first_pass.filter("_home IS NULL")
        .select(*keys, *output_cols)
        .unionByName(merged.drop("_step", "block"))
    )

    early_queries = first_pass.filter(f"_home = {_NO_HOME_CELL}").selectExpr(
        *keys, *query_cols, "_step AS _early_step"
    )
    if n_steps == 1 or early_queries.isEmpty():
        return results
    return results.unionByName(
        _search_early_steps(early_queries, cells, finish, schema)
    )


def _search_early_steps(
    queries: DataFrame, cells: SpatialPartitions, finish: NeighbourCallback, schema: str
) -> DataFrame:
    """Repartition and search per step for queries whose home cell has too few points, to avoid probing every cell."""

    def finish_step(
        key: dict, batch: pa.Table, neighbours: Neighbours
    ) -> Iterable[Columns]:
        restored = batch.drop_columns("is_train").append_column(
            "is_train", batch["_was_train"]
        )
        return finish(key | {"step": key["_early_step"]}, restored, neighbours)

    step_keys = [*cells.keys, "_early_step"]
    points = attach(
        cells.points, queries.select(step_keys).distinct(), cells.keys
    ).filter("first_step <= _early_step")
    combined = derive(
        queries.unionByName(points.select(queries.columns)),
        _was_train="is_train",
        is_train="_is_point",
    )
    return neighbour_join(
        combined.drop("_is_point"), step_keys, finish_step, schema
    ).drop("_early_step")


def _batches(queries: pa.Table, neighbours_per_query: int) -> Iterator[pa.Table]:
    batch_size = max(MAX_NEIGHBOURS_PER_BATCH // neighbours_per_query, 1)
    return (
        queries.slice(start, batch_size)
        for start in range(0, queries.num_rows, batch_size)
    )


def _to_neighbour_lists(
    queries: pa.Table, neighbours: Neighbours, mask: np.ndarray
) -> Columns:
    """Add the neighbours selected by `mask` as list columns, dropping queries that have none."""
    counts = mask.sum(1)
    offsets = np.concatenate([[0], counts[counts > 0].cumsum()]).astype(np.int32)
    matched = queries.filter(counts > 0)
    list_cols = {
        name: pa.ListArray.from_arrays(offsets, values[mask])
        for name, values in zip(_NEIGHBOUR_LIST_FIELDS, neighbours)
    }
    return {**dict(zip(matched.column_names, matched.columns)), **list_cols}


def _merge_neighbour_lists(block: pa.Table, k: int) -> tuple[pa.Table, Neighbours]:
    """Deduplicate queries by `id` and select the `k` nearest neighbours across each query's partial lists."""
    ids, distances, values = (
        pc.list_flatten(block[name]).to_numpy() for name in _NEIGHBOUR_LIST_FIELDS
    )
    query_ids, first_row = np.unique(vector(block, "id"), return_index=True)
    flat_query_ids = vector(block, "id").repeat(
        pc.list_value_length(block["_ids"]).to_numpy()
    )
    order = np.lexsort((ids, distances, flat_query_ids))
    starts = np.searchsorted(flat_query_ids[order], query_ids)
    top_k = order[
        starts[:, None] + np.arange(min(k, np.diff(starts, append=len(order)).min()))
    ]
    return block.take(first_row), Neighbours(
        ids[top_k], distances[top_k], values[top_k]
    )
