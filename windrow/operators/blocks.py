"""Pass size-bounded blocks of rows to NumPy via Arrow."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from windrow.operators.frames import derive, aggregate_by
from windrow.operators.lookup import LookupTable, attach
from windrow.runtime import block_rows, materialise, ship_package, estimate_task_count

Columns = Mapping[str, object]
"""Equal-length columns keyed by name: Arrow arrays, lists or NumPy arrays. A 2D array becomes an array column."""

BlockFunction = Callable[[dict, pa.Table], Iterable[Columns]]
RowFunction = Callable[[dict, dict[str, pa.Scalar]], Iterable[Columns]]

MAX_OPEN_ACCUMULATORS = 64

# Approximate limit on the rows sorted per task. Task counts are estimated from the stored data size, but
# cross-validation folds multiply the rows far beyond that.
ROWS_PER_TASK = 1 << 20


class Accumulator(Protocol):
    """Bounded-memory aggregation state for one group within a task."""

    def add(self, rows: pa.Table) -> None:
        """Update the state with a batch of rows."""

    def results(self) -> Iterable[Columns]:
        """Return the aggregated result as rows."""


def count_blocks(df: DataFrame, keys: Sequence[str], fill: float = 1.0) -> DataFrame:
    """Return the number of blocks (`n_blocks`) that each group needs at the fill ratio `fill`."""
    return aggregate_by(
        df, keys, n_blocks=f"ceil(count(*) / {fill * block_rows(df.sparkSession)}D)"
    )


def assign_blocks(df: DataFrame, keys: Sequence[str], fill: float = 1.0) -> DataFrame:
    """Hash-partition each group by `id` into `n_blocks` blocks, so every `block` is representative of its group."""
    return derive(
        attach(df, count_blocks(df, keys, fill), keys),
        block="pmod(xxhash64(id), n_blocks)",
    )


@dataclass(frozen=True)
class GroupsBySize:
    """Rows split into single-block groups (`small`) and multi-block groups (`large`, None if there are none)."""

    small: DataFrame
    large: DataFrame | None
    most_blocks: int
    n_rows: int = 0

    def map_small(
        self,
        keys: Sequence[str],
        func: BlockFunction,
        schema: str,
        waves: int = 1,
        **derived_cols: str,
    ) -> DataFrame:
        """Like `map_blocks` on the small groups, scaling the task count to the row count if it is known.

        `derived_cols` are computed after the shuffle to reduce the amount of shuffled data.
        """
        n_tasks = max(
            estimate_task_count(self.small, waves), self.n_rows // ROWS_PER_TASK
        )
        return _map_groups(
            derive(self.small.repartition(n_tasks, *keys), **derived_cols),
            keys,
            func,
            schema,
        )


def split_by_size(
    df: DataFrame, keys: Sequence[str], max_group_rows: int | None = None
) -> GroupsBySize:
    """Separate groups that fit in one task from those that need several, assigning `block` numbers to the latter.

    A known upper bound on group size, `max_group_rows`, can avoid the count. Large groups are materialised because
    they are read several times; small groups are read once.
    """
    block_size = block_rows(df.sparkSession)
    if max_group_rows is not None and max_group_rows <= block_size:
        return GroupsBySize(df, None, 1)
    counts = LookupTable(aggregate_by(df, keys, _n_rows="count(*)"), keys)
    max_group_rows, n_rows = (
        n or 0 for n in counts.table.selectExpr("max(_n_rows)", "sum(_n_rows)").first()
    )
    max_blocks = -(-max_group_rows // block_size)
    if max_blocks <= 1:
        return GroupsBySize(df, None, max_blocks, n_rows)
    with_counts = counts.attach(df)
    large_df = derive(
        with_counts.where(f"_n_rows > {block_size}"),
        block=f"pmod(xxhash64(id), ceil(_n_rows / {block_size}))",
    )
    small_df = with_counts.where(f"_n_rows <= {block_size}")
    return GroupsBySize(
        small_df.drop("_n_rows"),
        materialise(large_df.drop("_n_rows")),
        max_blocks,
        n_rows,
    )


def map_blocks(
    df: DataFrame, keys: Sequence[str], func: BlockFunction, schema: str, waves: int = 1
) -> DataFrame:
    """Call `func(key, rows)` on each group. The output columns are `keys` plus `schema`.

    The caller must bound the group size. `waves` requests that many tasks per core, to mitigate skew in block cost.
    """
    return _map_groups(
        df.repartition(estimate_task_count(df, waves), *keys), keys, func, schema
    )


def map_numbered_blocks(
    df: DataFrame, block_col: str, n_blocks: int, func: BlockFunction, schema: str
) -> DataFrame:
    """Like `map_blocks`, but assign equal-cost blocks to tasks round-robin by zero-based `block_col`, not by hash."""
    n_tasks = min(n_blocks, estimate_task_count(df, waves=4))
    partitioned_df = derive(df, _task=f"int({block_col} % {n_tasks})").repartitionById(
        n_tasks, "_task"
    )
    return _map_groups(partitioned_df, ["_task", block_col], func, schema).drop("_task")


def _map_groups(
    df: DataFrame, keys: Sequence[str], func: BlockFunction, schema: str
) -> DataFrame:
    ship_package(df.sparkSession)
    output_schema = _keyed_schema(df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_block(block: pa.Table) -> pa.Table:
        key = {name: block[name][0].as_py() for name in keys}
        return _to_table(key, func(key, block), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_block, output_schema)


def map_rows(
    df: DataFrame, keys: Sequence[str], func: RowFunction, schema: str
) -> DataFrame:
    """Like `map_blocks` without a shuffle, for rows that each hold a packed block or a model."""
    ship_package(df.sparkSession)
    output_schema = _keyed_schema(df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                row = dict(zip(batch.schema.names, values))
                key = {name: row[name].as_py() for name in keys}
                yield from _to_table(key, func(key, row), arrow_schema).to_batches()

    return df.mapInArrow(process_batches, output_schema)


def map_partition_groups(
    df: DataFrame, keys: Sequence[str], func: BlockFunction, schema: str, n_rows: int
) -> DataFrame:
    """Like `map_blocks` without a shuffle: read each partition in batches of about `n_rows` and group each batch."""
    ship_package(df.sparkSession)
    output_schema = _keyed_schema(df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, n_rows):
            for key_values, group_rows in _group_by_key(batch, keys):
                key = dict(zip(keys, key_values))
                yield from _to_table(
                    key, func(key, group_rows), arrow_schema
                ).to_batches()

    return df.mapInArrow(process_batches, output_schema)


def aggregate_partition_groups(
    df: DataFrame,
    keys: Sequence[str],
    accumulator_factory: Callable[[], Accumulator],
    schema: str,
) -> DataFrame:
    """Aggregate groups within each partition, without a shuffle. The output columns are `keys` plus `schema`.

    A group can produce several partial results, which the caller must merge. Each task keeps at most
    `MAX_OPEN_ACCUMULATORS` accumulators open.
    """
    ship_package(df.sparkSession)
    output_schema = _keyed_schema(df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulators: dict[tuple, Accumulator] = defaultdict(accumulator_factory)

        def flush_oldest() -> list[pa.RecordBatch]:
            key = next(iter(accumulators))
            return _to_table(
                dict(zip(keys, key)), accumulators.pop(key).results(), arrow_schema
            ).to_batches()

        for batch in batches:
            for key, group_rows in _group_by_key(batch, keys):
                accumulators[key].add(group_rows)
                if len(accumulators) > MAX_OPEN_ACCUMULATORS:
                    yield from flush_oldest()
        while accumulators:
            yield from flush_oldest()

    return df.mapInArrow(process_batches, output_schema)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _group_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    group_ids = np.zeros(batch.num_rows, np.int64)
    rows = pa.table(batch.drop_columns(list(keys)))
    for name in keys:
        codes = batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        group_ids = (
            pa.array(group_ids * batch.num_rows + codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    for row_indices in np.split(
        np.argsort(group_ids, kind="stable"), np.bincount(group_ids).cumsum()
    )[:-1]:
        yield tuple(batch[name][row_indices[0]].as_py() for name in keys), rows.take(
            row_indices
        )


def _keyed_schema(df: DataFrame, keys: Sequence[str], schema: str) -> StructType:
    """Build a schema of the `keys` columns, typed as in `df`, followed by the fields of `schema`."""
    input_schema = df.schema
    return StructType(
        [StructField(name, input_schema[name].dataType) for name in keys]
        + StructType.fromDDL(schema).fields
    )


def columns_ddl(df: DataFrame, columns: Iterable[str]) -> str:
    """Return the DDL schema string of `columns`, for passing them through a block function."""
    dtypes = dict(df.dtypes)
    return ", ".join(f"`{name}` {dtypes[name]}" for name in columns)


def _to_table(
    key: Mapping[str, object], parts: Iterable[Columns], arrow_schema: pa.Schema
) -> pa.Table:
    """Concatenate a block function's results, repeating the key values and filling missing fields with nulls."""
    tables = [arrow_schema.empty_table()]
    for part in parts:
        n_rows = len(next(iter(part.values())))
        arrays = [
            (
                _to_array(part[field.name], field.type)
                if field.name in part
                else pa.repeat(pa.scalar(key.get(field.name), field.type), n_rows)
            )
            for field in arrow_schema
        ]
        tables.append(pa.Table.from_arrays(arrays, schema=arrow_schema))
    return pa.concat_tables(tables[1:] or tables)


def _to_array(values, data_type: pa.DataType):
    if isinstance(values, (pa.Array, pa.ChunkedArray)):
        return values.cast(data_type)
    if isinstance(values, np.ndarray) and values.ndim == 2:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(values.ravel(), data_type.value_type), type=data_type
        )
    return pa.array(values, data_type)


def vector(block: pa.Table, name: str) -> np.ndarray:
    """Return one column of a block as a NumPy array."""
    return block[name].to_numpy()


def matrix(block: pa.Table, name: str = "x") -> np.ndarray:
    """Convert a column of equal-length arrays to a float64 matrix, one row per record. The block must not be empty."""
    values = block[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(block.num_rows, -1)
