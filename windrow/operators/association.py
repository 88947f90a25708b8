"""The phi-k coefficient (Baak et al., 2020), which detects arbitrary dependence in numeric and categorical variables.

It is the correlation at which a bivariate normal distribution gives the same chi-square on a contingency table of the
same shape. Contingency tables are stored as sparse rows in Spark, so variables may have any cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from windrow.operators.blocks import Columns, map_rows
from windrow.operators.frames import derive, explode_variants, aggregate_by
from windrow.operators.lookup import LookupTable, attach
from windrow.operators.profiling import equal_width_bin
from windrow.runtime import run_concurrently, materialise, get_task_count

# The normal distribution is binned over this many standard deviations on either side of the mean.
NORMAL_GRID_BOUND = 5.0

_BISECTION_STEPS = 22
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(48)
_ROWS_PER_CHUNK = 512


def phik(
    df: DataFrame,
    keys: Sequence[str],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    n_bins: int = 10,
) -> DataFrame:
    """Compute `chi2` and `phik` per group and variable pair, over the `n_pairs` rows where both are non-null.

    `var_a` sorts alphabetically before `var_b`. Each categorical value is a class, and numeric values are bucketed into
    `n_bins` equal-width bins between the group's minimum and maximum. Both statistics are null if either variable has
    a single class. Pairs with no rows in common are omitted.
    """
    pair_keys = [*keys, "var_a", "var_b"]
    cells = materialise(
        _contingency_cells(df, keys, numeric_cols, categorical_cols, n_bins)
    )

    def compute_phik(_key: dict, row: dict) -> Iterator[Columns]:
        yield {
            "phik": [
                phik_from_chi2(
                    *(
                        row[name].as_py()
                        for name in ("chi2", "n_pairs", "classes_a", "classes_b")
                    )
                )
            ]
        }

    chi2_df = _chi_squares(cells, pair_keys).repartition(
        get_task_count(cells.sparkSession), *pair_keys
    )
    return map_rows(
        chi2_df, [*pair_keys, "n_pairs", "chi2"], compute_phik, "phik double"
    )


def phik_from_chi2(
    chi2: float | None, n: int, classes_a: int, classes_b: int
) -> float | None:
    """Convert chi-square to phi-k. The degrees of freedom (expected by chance) map to 0 and the maximum maps to 1."""
    dof, (min_classes, max_classes) = (classes_a - 1) * (classes_b - 1), sorted(
        [classes_a, classes_b]
    )
    if chi2 is None:
        return None
    if min(chi2, n * (min_classes - 1)) <= dof * (1 + 1e-12):
        return 0.0
    fraction = (chi2 - dof) / (n * (min_classes - 1) - dof)
    if fraction > 1 - 1e-12:
        return 1.0
    grid = NormalGrid(max_classes, min_classes)
    low = 0.0
    high = 1.0
    target_chi2 = fraction * grid.greatest_chi2()
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if grid.chi2(middle) < target_chi2 else (low, middle)
    return (low + high) / 2


class NormalGrid:
    """Computes the chi-square per observation of a standard bivariate normal distribution binned on a uniform grid."""

    def __init__(self, n_rows: int, n_columns: int):
        self.row_edges, self.column_edges = (
            np.linspace(-NORMAL_GRID_BOUND, NORMAL_GRID_BOUND, n + 1)
            for n in (n_rows, n_columns)
        )
        self.row_shares, self.column_shares = map(
            _normal_bin_probabilities, (self.row_edges, self.column_edges)
        )

    def chi2(self, correlation: float) -> float:
        """Return the chi-square per observation at the given correlation.

        The CDF's deviation from independence is an integral over the correlation (Plackett, 1954). The integration
        variable is log(acos(correlation)), which keeps the integrand smooth as the correlation approaches 1.
        """
        start = math.log(math.acos(correlation))
        stop = math.log(math.pi / 2)
        angles = np.exp(start + (stop - start) * (_NODES + 1) / 2)
        weights = _WEIGHTS * angles * (stop - start) / (4 * math.pi)
        y = self.column_edges[:, None]
        total = 0.0
        for offset in range(0, len(self.row_shares), _ROWS_PER_CHUNK):
            x = self.row_edges[offset : offset + _ROWS_PER_CHUNK + 1, None, None]
            cdf_diff = (
                np.exp(
                    -((x - y) ** 2) / (2 * np.sin(angles) ** 2)
                    - x * y / (1 + np.cos(angles))
                )
                @ weights
            )
            expected = np.outer(
                self.row_shares[offset : offset + _ROWS_PER_CHUNK], self.column_shares
            )
            total += (np.diff(np.diff(cdf_diff, axis=0), axis=1) ** 2 / expected).sum()
        return total

    def greatest_chi2(self) -> float:
        """Return the maximum chi-square, reached at a correlation of 1 when all probability mass is on the diagonal."""
        edges = np.union1d(self.row_edges, self.column_edges)
        rows, columns = (
            np.searchsorted(axis_edges, edges[1:]) - 1
            for axis_edges in (self.row_edges, self.column_edges)
        )
        observed = _normal_bin_probabilities(edges)
        expected = self.row_shares[rows] * self.column_shares[columns]
        return (
            (observed - expected) ** 2 / expected - expected
        ).sum() + observed.sum() ** 2


def _normal_bin_probabilities(edges: np.ndarray) -> np.ndarray:
    return np.diff([math.erf(edge / math.sqrt(2)) / 2 for edge in edges])


def _contingency_cells(
    df: DataFrame,
    keys: Sequence[str],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    n_bins: int,
) -> DataFrame:
    """Count rows (`n`) per variable pair and classes `a` and `b`, pre-aggregating before exploding into pairs."""
    min_max_exprs = {
        f"_{agg}_{name}": f"{agg}({name})"
        for name in numeric_cols
        for agg in ("min", "max")
    }
    with_bounds = attach(
        df, aggregate_by(df, keys, _n="count(*)", **min_max_exprs), keys
    )
    bin_exprs = {
        name: equal_width_bin(name, f"_min_{name}", f"_max_{name}", n_bins)
        for name in numeric_cols
    }
    columns = sorted([*numeric_cols, *categorical_cols])
    joint_counts = aggregate_by(
        derive(with_bounds, **bin_exprs), [*keys, *columns], n="count(*)"
    )
    pairs = (
        {"var_a": f"'{a}'", "var_b": f"'{b}'", "a": a, "b": b}
        for a, b in combinations(columns, 2)
    )
    cells = explode_variants(
        derive(joint_counts, **{name: f"string({name})" for name in columns}),
        [*keys, "n"],
        pairs,
    )
    return aggregate_by(
        cells.filter("a IS NOT NULL AND b IS NOT NULL"),
        [*keys, "var_a", "var_b", "a", "b"],
        n="sum(n)",
    )


def _chi_squares(cells: DataFrame, pair_keys: list[str]) -> DataFrame:
    """Compute the chi-square statistic of each sparse contingency table.

    Empty cells contribute only their expected counts, obtained by subtracting those of the non-empty cells from the
    total in exact integer arithmetic.
    """

    def sum_counts(name: str, *class_cols: str) -> LookupTable:
        return LookupTable(
            aggregate_by(cells, [*pair_keys, *class_cols], **{name: "sum(n)"}),
            [*pair_keys, *class_cols],
        )

    marginal_jobs = (
        (lambda: sum_counts("n_a", "a")),
        (lambda: sum_counts("n_b", "b")),
        (lambda: sum_counts("n_pairs")),
    )
    for lookup in run_concurrently(cells.sparkSession, *marginal_jobs):
        cells = lookup.attach(cells)
    cells = derive(
        cells,
        product="CAST(n_a AS decimal(18)) * n_b",
        expected="double(n_a) * n_b / n_pairs",
    )
    empty_cells_expr = (
        "double(CAST(n_pairs AS decimal(18)) * n_pairs - sum(product)) / n_pairs"
    )
    chi2_df = aggregate_by(
        cells,
        [*pair_keys, "n_pairs"],
        classes_a="count(DISTINCT a)",
        classes_b="count(DISTINCT b)",
        chi2=f"sum(pow(n - expected, 2) / expected) + {empty_cells_expr}",
    )
    return derive(chi2_df, chi2="IF(least(classes_a, classes_b) > 1, chi2, NULL)")
