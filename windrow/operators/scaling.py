"""Fit standardisation and the Yeo-Johnson power transform per group."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windrow.functions.statistics import spread, has_multiple_values, yeo_johnson
from windrow.functions.values import string_array_literal
from windrow.operators.blocks import Columns, map_blocks, vector, assign_blocks
from windrow.operators.frames import derive, aggregate_by
from windrow.operators.lookup import attach

EXPONENT_RANGE = (-2.0, 2.0)

_FIT_COLUMNS = ("n_rows", "exponent", "psi_mean", "psi_std", "mean", "std", "maximum")


def standardise(
    rows: DataFrame, keys: Sequence[str], column: str, fit_on: str
) -> DataFrame:
    """Standardise `column` per group, adding `centre`, `spread` and the `scaled` value.

    Statistics are fitted on the rows matching the `fit_on` predicate. Groups with no matching rows are dropped.
    """
    centre_expr = f"IF({has_multiple_values(column)}, avg({column}), min({column}))"
    stats_df = aggregate_by(
        rows.filter(fit_on), keys, centre=centre_expr, spread=spread(column)
    )
    return derive(attach(rows, stats_df, keys), scaled=f"({column} - centre) / spread")


def with_scaled_vector(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fit_on: str = "true",
    centred: bool = False,
) -> DataFrame:
    """Add the array `x` of `columns`, each divided by its spread over the group's rows matching `fit_on`."""
    centre_exprs = [
        (
            f"IF({has_multiple_values(name)}, avg({name}), min({name}))"
            if centred
            else "0D"
        )
        for name in columns
    ]
    stats_df = aggregate_by(
        rows.filter(fit_on),
        keys,
        _centre=f"array({', '.join(centre_exprs)})",
        _spread=f"array({', '.join(map(spread, columns))})",
    )
    scaled_sql = ", ".join(
        f"({name} - _centre[{i}]) / _spread[{i}]" for i, name in enumerate(columns)
    )
    return derive(attach(rows, stats_df, keys), x=f"array({scaled_sql})").drop(
        "_centre", "_spread"
    )


def power_transform_expr(value: str, exponent: str, psi_mean: str, psi_std: str) -> str:
    """Return a SQL expression that applies a fitted power transform to `value` and standardises the result."""
    return f"({yeo_johnson(value, exponent)} - {psi_mean}) / IF({psi_std} > 0, {psi_std}, 1D)"


def fit_power_transforms(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    cells_per_unit: int = 1024,
    timed: bool = False,
) -> DataFrame:
    """Fit the maximum-likelihood Yeo-Johnson `exponent` per group and `feature` in a single scan.

    The transform is a smooth function of z = sign(x) * log(1 + |x|). Spark bins z into narrow histogram cells and
    computes the first four power sums in each. The number of cells is bounded, even over the full range of doubles.
    A Taylor series gives the likelihood of any exponent from those sums, so the search never rescans the input.

    The result also includes `n_rows`, `psi_mean` and `psi_std` of the transformed values, `mean`, `std` and `maximum`
    of the raw values, and `seconds`, the group's search time divided evenly among its features. With `timed`,
    `seconds` also covers the scan, which then runs block by block because Spark doesn't time aggregations per group.
    """
    histogram_df = (_build_timed_histogram if timed else _build_histogram)(
        rows, keys, columns, cells_per_unit
    )

    def fit_group(_key: dict, block: pa.Table) -> Iterator[Columns]:
        start_time, block = time.perf_counter(), block.sort_by("cell")
        arrays = {
            name: vector(block, name) for name in block.column_names if name not in keys
        }
        positions = np.unique(arrays["position"])
        fits = [
            _find_best_exponent(
                {
                    name: column[arrays["position"] == p]
                    for name, column in arrays.items()
                },
                cells_per_unit,
            )
            for p in positions
        ]
        seconds = np.full(
            len(positions),
            (time.perf_counter() - start_time + arrays["seconds"].sum())
            / len(positions),
        )
        yield {
            "position": positions,
            "seconds": seconds,
            **dict(zip(_FIT_COLUMNS, map(list, zip(*fits)))),
        }

    schema = "position int, seconds double, n_rows bigint, " + ", ".join(
        f"{name} double" for name in _FIT_COLUMNS[1:]
    )
    fits_df = map_blocks(histogram_df, keys, fit_group, schema)
    return fits_df.selectExpr(
        *keys,
        f"{string_array_literal(columns)}[position] AS feature",
        *_FIT_COLUMNS,
        "seconds",
    )


def _build_histogram(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], cells_per_unit: int
) -> DataFrame:
    values_df = rows.selectExpr(
        *keys,
        f"posexplode(array({', '.join(f'double({c})' for c in columns)})) AS (position, x)",
    )
    signed_log_df = derive(values_df, z=f"signum(x) * log1p(abs(x)) * {cells_per_unit}")
    return aggregate_by(
        derive(signed_log_df, cell="floor(z)", offset="z - floor(z)"),
        [*keys, "position", "cell"],
        n="count(*)",
        low="min(x)",
        high="max(x)",
        seconds="0D",
        **{f"power{k}": f"sum({' * '.join(['offset'] * k)})" for k in range(1, 5)},
    )


def _build_timed_histogram(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], cells_per_unit: int
) -> DataFrame:
    def aggregate_block(_key: dict, block: pa.Table) -> Iterator[Columns]:
        for position, name in enumerate(columns):
            start_time = time.thread_time()
            x = np.sort(vector(block, name)).astype(np.float64)
            z = np.sign(x) * np.log1p(np.abs(x)) * cells_per_unit
            cells = np.floor(z)
            unique_cells, starts, counts = np.unique(
                cells, return_index=True, return_counts=True
            )
            offset_powers = accumulate([z - cells] * 4, np.multiply)
            power_sums = {
                f"power{k}": np.add.reduceat(powers, starts)
                for k, powers in enumerate(offset_powers, 1)
            }
            constants = {
                "position": position,
                "seconds": (time.thread_time() - start_time) / len(counts),
            }
            cell_stats = {
                "cell": unique_cells,
                "n": counts,
                "low": x[starts],
                "high": x[starts + counts - 1],
            }
            yield cell_stats | power_sums | {
                name: np.full(len(counts), value) for name, value in constants.items()
            }

    sum_columns = ["seconds", *(f"power{k}" for k in range(1, 5))]
    schema = "position int, cell bigint, n bigint, " + ", ".join(
        f"{name} double" for name in ("low", "high", *sum_columns)
    )
    partials_df = map_blocks(
        assign_blocks(rows.select(*keys, "id", *columns), keys),
        [*keys, "block"],
        aggregate_block,
        schema,
    )
    sum_exprs = {name: f"sum({name})" for name in ("n", *sum_columns)}
    return aggregate_by(
        partials_df,
        [*keys, "position", "cell"],
        low="min(low)",
        high="max(high)",
        **sum_exprs,
    )


def _find_best_exponent(histogram: dict[str, np.ndarray], cells_per_unit: int) -> tuple:
    """Find the maximum-likelihood exponent for one feature and return its `_FIT_COLUMNS` values.

    The log-likelihood is concave, so a coarse-to-fine grid search finds its maximum.
    """
    n_rows = int(histogram["n"].sum())
    maximum = histogram["high"].max()
    if histogram["low"].min() == maximum:
        return n_rows, 1.0, maximum, 0.0, maximum, 0.0, maximum

    weights = histogram["n"] / n_rows
    r1, r2, r3, r4 = (
        histogram[f"power{k}"] / histogram["n"] / cells_per_unit**k for k in range(1, 5)
    )
    z = histogram["cell"] / cells_per_unit + r1
    has_variance = histogram["low"] < histogram["high"]
    m2 = has_variance * np.maximum(r2 - r1**2, 0)
    m3 = has_variance * (r3 - 3 * r1 * r2 + 2 * r1**3)
    m4 = has_variance * (r4 - 4 * r1 * r3 + 6 * r1**2 * r2 - 3 * r1**4)
    origin = np.clip(0.0, z.min(), z.max())

    def compute_moments(exponents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and variance of the transformed values for each exponent.

        Working relative to `origin` preserves precision when the values lie in a narrow range far from zero.
        """
        rate = exponents[:, None] - 2 * (histogram["cell"] < 0)
        slope = np.exp(rate * z)
        cell_means = np.exp(rate * origin) * _scaled_expm1(
            rate, z - origin
        ) + slope * rate * (m2 / 2 + rate * m3 / 6)
        cell_vars = slope**2 * (m2 + rate * m3 + rate**2 * (7 * m4 / 12 - m2**2 / 4))
        mean = cell_means @ weights
        return (
            _scaled_expm1(exponents - 2 * (origin < 0), origin) + mean,
            ((cell_means - mean[:, None]) ** 2 + cell_vars) @ weights,
        )

    low, high = EXPONENT_RANGE
    with np.errstate(all="ignore"):
        for _ in range(7):
            grid = np.linspace(low, high, 9)
            log_likelihood = (grid - 1) * (z @ weights) - np.log(
                compute_moments(grid)[1]
            ) / 2
            best_idx = int(
                np.argmax(np.nan_to_num(log_likelihood, nan=-np.inf, posinf=-np.inf))
            )
            low, high = grid[max(best_idx - 1, 0)], grid[min(best_idx + 1, 8)]
        means, variances = compute_moments(np.array([grid[best_idx], 1.0]))
    stds = np.sqrt(np.maximum(variances, 0))
    return n_rows, grid[best_idx], means[0], stds[0], means[1], stds[1], maximum


def _scaled_expm1(rate: np.ndarray, z) -> np.ndarray:
    return np.where(rate == 0, z, np.expm1(rate * z) / rate)
