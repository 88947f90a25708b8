"""Fill gaps in time series from the nearest non-null values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from windrow.functions.times import seconds_between
from windrow.operators.blocks import Columns, columns_ddl, map_blocks, vector
from windrow.operators.frames import derive, explode_variants, over_clause, aggregate_by
from windrow.operators.ordering import number_rows
from windrow.runtime import block_rows, estimate_task_count

METHODS = ("pad", "bfill", "nearest", "linear", "time")

# For each side of a row: the aggregate that picks a segment's nearest non-null value, and the matching window function.
_SIDES = {"before": ("max", "lag"), "after": ("min", "lead")}


def with_known_neighbours(
    numbered_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_before` and `<column>_after`: `row_no`, `valid_time` and `value` of the nearest non-null values.

    The input must come from `number_rows`. Each series is split into segments that are searched in parallel. Neighbours
    outside a segment are joined from a table of each segment's first and last non-null values.
    """
    segmented_df, boundaries = _split_into_segments(numbered_df, keys, columns)
    segment_keys = [*keys, "_stretch"]
    value_structs = {
        name: f"IF({name} IS NULL, NULL, struct(row_no, valid_time, {name} AS value))"
        for name in columns
    }
    window = over_clause(segment_keys, "row_no")
    neighbour_exprs = {
        f"{name}_{side}": f"coalesce({window_fn}({value_structs[name]}) IGNORE NULLS {window}, {name}_{side})"
        for name in columns
        for side, (_, window_fn) in _SIDES.items()
    }
    partitioned_df = segmented_df.repartition(
        estimate_task_count(segmented_df), *segment_keys
    )
    return derive(
        partitioned_df.join(boundaries, segment_keys, "left"), **neighbour_exprs
    ).drop("_stretch")


def estimate(column: str, method: str) -> str:
    """Return SQL that imputes a value between two non-null neighbours using `method`; see `with_known_neighbours`."""
    before = f"{column}_before"
    after = f"{column}_after"
    before_is_nearer = (
        f"valid_time - {before}.valid_time <= {after}.valid_time - valid_time"
    )
    return {
        "pad": f"{before}.value",
        "bfill": f"{after}.value",
        "nearest": f"IF({before_is_nearer}, {before}.value, {after}.value)",
        "linear": _linear_interpolation_expr(column, by_time=False),
        "time": f"coalesce({_linear_interpolation_expr(column, by_time=True)}, {before}.value)",
    }[method]


def fill_gaps(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], limit: int
) -> DataFrame:
    """Interpolate `columns` linearly in time within each series, and count each row's filled values in `n_filled`.

    A null is filled if a non-null value lies at most `limit` rows before or after it, so the middle of a long gap stays
    null. At the ends of a series the nearest non-null value is repeated. Rows are ordered by `valid_time`, then `id`.
    """

    def interpolate_segment(_key: dict, segment: pa.Table) -> Iterator[Columns]:
        segment = segment.sort_by("row_no")
        filled = {name: _fill_segment(segment, name, limit) for name in columns}
        n_filled = sum(
            _is_null(segment[name]) & ~_is_null(filled[name]) for name in columns
        )
        output = (
            {name: segment[name] for name in non_key_columns}
            | filled
            | {"n_filled": pa.array(n_filled)}
        )
        yield {
            name: values.filter(segment["_is_own"]) for name, values in output.items()
        }

    def build_boundary_row(name: str, side: str) -> dict[str, str]:
        values = dict.fromkeys(columns, "double(NULL)") | {name: f"{name}_{side}.value"}
        return {
            **values,
            **{field: f"{name}_{side}.{field}" for field in ("row_no", "valid_time")},
            "_is_own": "false",
        }

    non_key_columns = [name for name in df.columns if name not in keys]
    segment_keys = [*keys, "_stretch"]
    numbered_df = derive(
        number_rows(df, keys),
        **{name: f"double({name})" for name in columns},
        _is_own="true",
    )
    segmented_df, boundaries = _split_into_segments(numbered_df, keys, columns)
    boundary_rows = explode_variants(
        boundaries,
        segment_keys,
        (build_boundary_row(name, side) for name in columns for side in _SIDES),
    )
    combined_df = segmented_df.drop("n_rows").unionByName(
        boundary_rows.filter("row_no IS NOT NULL"), allowMissingColumns=True
    )
    schema = f"{columns_ddl(numbered_df, non_key_columns)}, n_filled int"
    return map_blocks(combined_df, segment_keys, interpolate_segment, schema).select(
        *df.columns, "n_filled"
    )


def _split_into_segments(
    numbered_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a segment id, `_stretch`, and the nearest non-null values outside each segment.

    The second DataFrame only covers series longer than one segment.
    """
    segment_length = (
        f"greatest({block_rows(numbered_df.sparkSession)}, ceil(sqrt(n_rows)))"
    )
    segmented_df = derive(numbered_df, _stretch=f"row_no DIV {segment_length}")
    endpoint_exprs, neighbour_exprs = {}, {}
    for name in columns:
        position = f"IF({name} IS NULL, NULL, row_no)"
        for side, (agg_fn, window_fn) in _SIDES.items():
            alias = f"{name}_{side}"
            # Aggregate each field separately, because Spark uses sort-based aggregation for structs.
            time, value = (
                f"{agg_fn}_by({field}, {position})" for field in ("valid_time", name)
            )
            endpoint = f"struct({agg_fn}({position}) AS row_no, {time} AS valid_time, {value} AS value)"
            endpoint_exprs[alias] = f"IF(count({name}) > 0, {endpoint}, NULL)"
            neighbour_exprs[alias] = (
                f"{window_fn}({alias}) IGNORE NULLS {over_clause(keys, '_stretch')}"
            )
    return segmented_df, derive(
        aggregate_by(
            segmented_df.filter(f"n_rows > {segment_length}"),
            [*keys, "_stretch"],
            **endpoint_exprs,
        ),
        **neighbour_exprs,
    )


def _fill_segment(segment: pa.Table, column: str, limit: int) -> pa.Array:
    """Fill the gaps in one column of a sorted segment. Leading and trailing gaps use their one neighbour for both sides."""
    is_null = _is_null(segment[column])
    valid_idx = np.flatnonzero(~is_null)
    null_idx = np.flatnonzero(is_null)
    values = vector(segment, column).copy()
    row_no = vector(segment, "row_no")
    times = vector(segment, "valid_time")
    if len(valid_idx):
        n_valid_before = null_idx - np.arange(len(null_idx))
        before, after = valid_idx.take(
            [n_valid_before - 1, n_valid_before], mode="clip"
        )
        elapsed, span = (
            (times[end] - times[before]) / np.timedelta64(1, "s")
            for end in (null_idx, after)
        )
        with np.errstate(all="ignore"):
            interpolated = values[before] + (values[after] - values[before]) * (
                elapsed / span
            )
        values[null_idx] = np.where(span > 0, interpolated, values[before])
        is_null[null_idx] = (
            np.minimum(
                *(np.abs(row_no[side] - row_no[null_idx]) for side in (before, after))
            )
            > limit
        )
    return pa.array(values, mask=is_null)


def _is_null(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.is_null(values).to_numpy(zero_copy_only=False)


def _linear_interpolation_expr(column: str, by_time: bool) -> str:
    """Return SQL that interpolates linearly between a row's neighbours.

    The result is null if either neighbour is missing or, with `by_time`, if they share a timestamp.
    """
    before = f"{column}_before"
    after = f"{column}_after"
    if by_time:
        offset, span = (
            seconds_between(f"{before}.valid_time", end)
            for end in ("valid_time", f"{after}.valid_time")
        )
    else:
        offset, span = (
            f"{end} - {before}.row_no" for end in ("row_no", f"{after}.row_no")
        )
    return f"{before}.value + ({after}.value - {before}.value) * try_divide({offset}, {span})"
