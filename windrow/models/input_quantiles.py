"""Compute exact feature quantiles for datasets stored as serialised blocks, without exploding to one row per value.

Each feature is range-partitioned into as many slabs as there are blocks. Every block sends each slab its serialised
distinct values in that range and the count of values below it, from which the slab derives global ranks. Slab bounds
are estimated from a single block. They only affect load balancing: any bounds produce the same quantiles.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.models.learner import bin_edge_ranks
from windrow.operators.blocks import Columns, map_blocks, map_rows, vector
from windrow.operators.frames import aggregate_by
from windrow.operators.lookup import attach

_SLAB_CHUNK_SCHEMA = (
    "step int, axis int, slab int, n bigint, n_before bigint, content binary"
)


def compute_edge_order_statistics(
    blocks_df: DataFrame, keys: Sequence[str], n_steps: int
) -> DataFrame:
    """Return a `ranked` array per dataset and `step`: the values at `bin_edge_ranks`, concatenated in feature order.

    `blocks_df` has the `keys`, `block` and `rows` columns. `rows` is a pickled `Block` plus each row's first step.
    """
    datasets = aggregate_by(blocks_df, keys, block="min(block)", n_slabs="count(*)")
    bounds = map_rows(
        attach(blocks_df, datasets, [*keys, "block"]),
        keys,
        _estimate_slab_bounds,
        "borders binary",
    )
    chunks = map_rows(
        attach(blocks_df, bounds, keys),
        keys,
        partial(_split_into_slabs, n_steps),
        _SLAB_CHUNK_SCHEMA,
    )
    order_stats = map_blocks(
        chunks,
        [*keys, "step", "axis", "slab"],
        _select_values_at_ranks,
        "place int, value double",
    )
    return aggregate_by(
        order_stats,
        [*keys, "step"],
        ranked="array_sort(collect_list(struct(axis, place, value))).value",
    )


def _estimate_slab_bounds(_key: dict, row: dict) -> Iterator[Columns]:
    x = pickle.loads(row["rows"].as_buffer())[0].x
    n_slabs = row["n_slabs"].as_py()
    yield {
        "borders": [
            pickle.dumps(
                np.sort(x, axis=0)[np.arange(1, n_slabs) * len(x) // n_slabs].T
            )
        ]
    }


def _split_into_slabs(n_steps: int, _key: dict, row: dict) -> Iterator[Columns]:
    (block, first_steps), bounds = (
        pickle.loads(row[name].as_buffer()) for name in ("rows", "borders")
    )
    for step in range(first_steps.min(), n_steps + 1):
        for axis, column in enumerate(block.x[first_steps <= step].T):
            values, counts = np.unique(column, return_counts=True)
            offsets = np.searchsorted(values, bounds[axis])
            chunks = zip(
                np.split(values, offsets),
                np.split(counts.astype(np.min_scalar_type(counts.max())), offsets),
            )
            common_fields = {"step": step, "axis": axis, "n": len(column)}
            yield {
                "slab": np.arange(len(offsets) + 1),
                "n_before": np.append(0, counts.cumsum())[np.append(0, offsets)],
                "content": [*map(pickle.dumps, chunks)],
                **{
                    name: np.full(len(offsets) + 1, value)
                    for name, value in common_fields.items()
                },
            }


def _select_values_at_ranks(_key: dict, pieces: pa.Table) -> Iterator[Columns]:
    values, counts = map(
        np.concatenate,
        zip(*(pickle.loads(payload.as_buffer()) for payload in pieces["content"])),
    )
    order = np.argsort(values)
    local_ranks = (
        bin_edge_ranks(vector(pieces, "n").sum()).ravel()
        - vector(pieces, "n_before").sum()
    )
    rank_indices = np.flatnonzero(
        (local_ranks >= 0) & (local_ranks < counts.sum(dtype=np.int64))
    )
    value_indices = np.searchsorted(
        counts[order].cumsum(dtype=np.int64), local_ranks[rank_indices], "right"
    )
    yield {"place": rank_indices, "value": values[order[value_indices]]}
