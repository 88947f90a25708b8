"""Evaluate imputation methods by masking known values and imputing them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.functions.statistics import percentage_error
from windrow.operators.blocks import Columns, map_blocks, vector
from windrow.operators.frames import derive, explode_variants, aggregate_by
from windrow.operators.gaps import METHODS, estimate, with_known_neighbours
from windrow.operators.lookup import attach
from windrow.operators.ordering import (
    count_mean_median,
    exact_quantiles,
    number_rows,
    running_totals,
)
from windrow.runtime import materialise

SPLINE_METHODS = ("polynomial", "spline")

# Splines are fitted per segment. A value's influence decays geometrically, so overlap makes edge effects negligible.
SEGMENT_LENGTH = 96
SEGMENT_OVERLAP = 32


def impute_from_neighbours(
    numbered_df: DataFrame,
    keys: Sequence[str],
    column: str,
    mask_expr: str,
    methods: Sequence[str] = METHODS,
) -> DataFrame:
    """Mask the rows matching `mask_expr` and impute them from their neighbours.

    Returns `actual` and `estimate` per `method` for masked rows that have a known value on both sides.
    """
    masked_df = derive(numbered_df, visible=f"IF({mask_expr}, NULL, {column})")
    imputable_df = with_known_neighbours(masked_df, keys, ["visible"]).filter(
        "visible IS NULL AND visible_before IS NOT NULL AND visible_after IS NOT NULL"
    )
    variants = [
        {"method": f"'{method}'", "estimate": estimate("visible", method)}
        for method in methods
    ]
    return explode_variants(imputable_df, [*keys, f"{column} AS actual"], variants)


def impute_with_splines(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    mask_expr: str,
    degree: int = 3,
    smoothing: float = 0.1,
) -> DataFrame:
    """Impute masked rows like `impute_from_neighbours`, using splines of the given `degree` over time.

    'polynomial' interpolates every unmasked value. 'spline' is a smoothing spline that penalises the squared second
    differences of its coefficients with weight `smoothing`. Unmasked values with the same timestamp are averaged first.
    """
    if not 1 <= degree <= 5:
        raise ValueError(f"the order of a spline must be 1 to 5, not {degree}")
    timestamps_df = aggregate_by(
        df,
        [*keys, "valid_time"],
        known=f"avg(IF({mask_expr}, NULL, {column}))",
        wanted=f"bool_or({mask_expr})",
    )
    indexed_df = running_totals(
        derive(timestamps_df, n="int(known IS NOT NULL)"), keys, ["valid_time"]
    )
    overlap = f"n * {SEGMENT_OVERLAP}"
    segment_ids = f"sequence((n_before - {overlap}) DIV {SEGMENT_LENGTH}, (n_before + {overlap}) DIV {SEGMENT_LENGTH})"
    segments_df = indexed_df.selectExpr(
        *keys,
        "valid_time",
        "known",
        "wanted",
        "n_before",
        f"explode({segment_ids}) AS piece",
    )

    def impute_segment(key: dict, block: pa.Table) -> Iterator[Columns]:
        block = block.sort_by("valid_time")
        times = vector(block, "valid_time")
        values = vector(block, "known")
        hours = (times - times[len(times) // 2]) / np.timedelta64(1, "h")
        is_known = ~np.isnan(values)
        to_impute = vector(block, "wanted") & (
            vector(block, "n_before") // SEGMENT_LENGTH == key["piece"]
        )
        if is_known.sum() > degree:
            to_impute &= (hours >= hours[is_known][0]) & (hours <= hours[is_known][-1])
            estimates = _spline_values(
                hours[is_known], values[is_known], hours[to_impute], degree, smoothing
            )
            yield {
                "valid_time": times[to_impute],
                **dict(zip(SPLINE_METHODS, estimates)),
            }

    schema = "valid_time timestamp_ntz, " + ", ".join(
        f"{method} double" for method in SPLINE_METHODS
    )
    estimates_df = map_blocks(
        segments_df, [*keys, "piece"], impute_segment, schema
    ).drop("piece")
    imputed_df = attach(df.filter(mask_expr), estimates_df, [*keys, "valid_time"])
    variants = [
        {"method": f"'{method}'", "estimate": method} for method in SPLINE_METHODS
    ]
    return explode_variants(imputed_df, [*keys, f"{column} AS actual"], variants)


def compute_imputation_errors(imputed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_hidden` and the mean and exact median absolute percentage error per group and method."""
    errors_df = derive(imputed_df, error=percentage_error("actual", "estimate"))
    return count_mean_median(errors_df, [*keys, "method"], "error", count="n_hidden")


def compare_methods(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    mask_expr: str,
    methods: Sequence[str] = METHODS,
) -> DataFrame:
    """Compute imputation error metrics per group, `column_name` and `method`.

    `mask_expr` is a predicate on `row_no` that selects the non-null values to mask. Returns `n_hidden`, `n_zero`
    (masked zeros, which have no percentage error), `mae`, and the mean and exact median of the percentage errors,
    which have the sign of the actual value. All columns share one sort.
    """
    if unknown := set(methods) - set(METHODS):
        raise ValueError(
            f"unknown methods {sorted(unknown)}; choose from {', '.join(METHODS)}"
        )
    series_keys = [*keys, "column_name"]
    metric_keys = [*keys, "column_name", "method"]
    variants = (
        {"column_name": f"'{name}'", "value": f"double(`{name}`)"} for name in columns
    )
    values_df = materialise(
        explode_variants(df, [*keys, "id", "valid_time"], variants).filter(
            "value IS NOT NULL"
        )
    )
    imputed_df = impute_from_neighbours(
        number_rows(values_df, series_keys), series_keys, "value", mask_expr, methods
    )
    errors_df = materialise(
        derive(imputed_df, error=percentage_error("actual", "estimate"))
    )
    count_exprs = {"n_hidden": "count(*)", "n_zero": "count_if(actual = 0)"}
    metrics_df = aggregate_by(
        errors_df,
        metric_keys,
        **count_exprs,
        mae="avg(abs(estimate - actual))",
        mean_error="avg(error)",
    )
    return metrics_df.join(
        exact_quantiles(errors_df, metric_keys, "error", {"median_error": 0.5}),
        metric_keys,
        "left",
    )


def _spline_values(
    times: np.ndarray,
    values: np.ndarray,
    query_times: np.ndarray,
    degree: int,
    smoothing: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit interpolating and smoothing splines with not-a-knot end conditions and evaluate them at `query_times`."""
    knot_sites = times if degree % 2 else (times[1:] + times[:-1]) / 2
    n_skipped = (degree + 1) // 2
    knots = np.concatenate(
        [
            [times[0]] * (degree + 1),
            knot_sites[n_skipped:-n_skipped],
            [times[-1]] * (degree + 1),
        ]
    )
    design = _b_spline_basis(knots, times, degree)
    query_basis = _b_spline_basis(knots, query_times, degree)
    second_diff = np.diff(np.eye(len(times)), 2, axis=0)
    mean = values.mean()
    interp_coeffs = _solve(design, values - mean)
    smooth_coeffs = _solve(
        design.T @ design + smoothing * second_diff.T @ second_diff,
        design.T @ (values - mean),
    )
    return mean + query_basis @ interp_coeffs, mean + query_basis @ smooth_coeffs


def _solve(system: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a linear system, falling back to least squares if it is singular.

    Timestamps only microseconds apart can make the system singular; least squares treats them as a single point.
    """
    try:
        return np.linalg.solve(system, rhs)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(system, rhs)[0]


def _b_spline_basis(knots: np.ndarray, points: np.ndarray, degree: int) -> np.ndarray:
    """Evaluate all B-spline basis functions of `degree` at `points` using the Cox-de Boor recursion."""
    span = np.minimum(
        np.searchsorted(knots, points, "right") - 1, len(knots) - degree - 2
    )
    basis = np.eye(len(knots) - 1)[span]
    for step in range(1, degree + 1):
        width = knots[step:] - knots[:-step]
        weights = (points[:, None] - knots[:-step]) / np.where(width > 0, width, np.inf)
        basis = (weights * basis)[:, :-1] + ((1 - weights) * basis)[:, 1:]
    return basis
