"""Test the full profile's statistics against brute force: Kendall's tau, frequent values, pairwise missingness and phi-k."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.brute_force import to_pandas
from tests.compare import run_sql
from windrow.operators.association import phik, phik_from_chi2
from windrow.operators.concordance import kendall_tau, net_concordance
from windrow.operators.frames import derive
from windrow.operators.frequent_values import notable_values, find_candidate_values
from windrow.operators.shared_gaps import compute_pairwise_missingness
from windrow.operators.weather import RUN_LABELS
from windrow.plans.workflow import start
from windrow.queries.inputs_sql import RUNS
from windrow.runtime import BLOCK_ROWS_KEY
from windrow.sources.tables import read_table


def load_observations(data_dir: str) -> dict[str, pd.DataFrame]:
    return dict(
        list(run_sql(f"WITH {RUNS} FROM runs", data_dir).to_pandas().groupby("nwp"))
    )


def classes(values: pd.Series) -> pd.Series:
    if values.name in RUN_LABELS:
        return values
    return np.floor((values - values.min()) / (values.max() - values.min()) * 10).clip(
        upper=9
    )


def reference_phik(
    pdf: pd.DataFrame, col_a: str, col_b: str
) -> tuple[int, float, float]:
    chi2, *shape = brute_force.chi_square(classes(pdf[col_a]), classes(pdf[col_b]))
    n_pairs = len(pdf[[col_a, col_b]].dropna())
    return n_pairs, chi2, phik_from_chi2(chi2, n_pairs, *shape)


def assert_gaps_match_brute_force(
    actual_pdf: pd.DataFrame, input_pdf: pd.DataFrame
) -> None:
    null_mask = input_pdf[sorted(input_pdf)].isna().astype(int)
    both_null_counts = null_mask.T @ null_mask
    pearson = null_mask.corr()
    mismatch_counts = null_mask.T @ (1 - null_mask) + (1 - null_mask).T @ null_mask
    linkage = brute_force.average_linkage(np.sqrt(mismatch_counts))
    actual_pdf = actual_pdf.sort_values(["column_a", "column_b"]).set_index(
        ["column_a", "column_b"]
    )
    assert list(actual_pdf.index) == list(combinations(sorted(input_pdf), 2))
    expected = [
        (
            both_null_counts.at[pair],
            mismatch_counts.at[pair],
            pearson.at[pair],
            *linkage[pair],
        )
        for pair in actual_pdf.index
    ]
    np.testing.assert_allclose(actual_pdf.to_numpy(float), expected, atol=1e-9)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-3, 3), st.integers(-40, 40), st.integers(1, 10**6)),
        min_size=1,
    )
)
def test_net_concordance_matches_weighted_pairwise_sum(points):
    expected = sum(
        w1 * w2 * np.sign(x1 - x2) * np.sign(y1 - y2)
        for (x1, y1, w1), (x2, y2, w2) in combinations(points, 2)
    )
    assert net_concordance(*np.array(points).T) == expected


@pytest.mark.parametrize("block_rows", [100_000, 12])
def test_kendall_tau_matches_brute_force(spark, configure, block_rows):
    configure(BLOCK_ROWS_KEY, block_rows)
    df = derive(
        spark.range(3000),
        g="CASE WHEN id = 0 THEN 'single' WHEN id % 20 = 0 THEN 'small' ELSE 'large' END",
        smooth="sin(id)",
        tied="IF(id % 7 = 3, NULL, round(sin(id) + cos(5 * id), 1))",
        hot="CASE id % 3 WHEN 0 THEN 0D WHEN 1 THEN -0D ELSE sin(3 * id) - sin(id) END",
        flat="IF(id % 20 = 0, 1D, -exp(sin(id)))",
    )
    columns = ["smooth", "tied", "hot", "flat"]
    groups = dict(list(to_pandas(df).groupby("g")))
    actual = kendall_tau(df, ["g"], columns).collect()
    assert len(actual) == 18
    for row in actual:
        non_null_pairs = groups[row.g][[row.var_a, row.var_b]].dropna().to_numpy()
        assert (row.n_pairs, row.kendall_tau) == (
            len(non_null_pairs),
            pytest.approx(brute_force.kendall_tau(*non_null_pairs.T), abs=1e-12),
        )


def test_notable_values_are_exact_with_or_without_sketch_guarantee(spark):
    value_expr = """CASE g WHEN 0 THEN IF(id % 3 = 0, sin(id), id DIV 5 % 7 * 1.5D) WHEN 1 THEN round(sin(id), 3)
               WHEN 2 THEN array(0D, -0D, NULL, 2D)[id DIV 5 % 4] WHEN 3 THEN NULL ELSE id % 2 END"""
    values_df = derive(
        derive(spark.range(0, 60_000, 1, 3), g="IF(id % 5 = 4, id % 1000, id % 5)"),
        value=value_expr,
    )
    groups, candidates_df = find_candidate_values(
        values_df, ["g"], n_frequent=4, n_extreme=2, capacity=50
    )
    stats_by_group = {row.g: row for row in groups.table.collect()}
    assert [stats_by_group[g].is_proven for g in range(3)] == [True, False, True]
    assert (
        0 < stats_by_group[0].slack <= 12_000 / 51
        and candidates_df.where("g = 0").count() <= 7 + 4
    )

    expected = []
    for g, group_pdf in to_pandas(values_df).groupby("g"):
        counts = Counter(group_pdf.value.dropna())
        extremes = {
            "lowest": sorted(counts)[:2],
            "highest": sorted(counts, reverse=True)[:2],
        }
        for kind, values in (
            extremes | {"frequent": sorted(counts, key=lambda v: (-counts[v], v))[:4]}
        ).items():
            expected += [
                (g, kind, i, v, counts[v], 100 * counts[v] / len(group_pdf))
                for i, v in enumerate(values, 1)
            ]
    actual = notable_values(
        values_df, ["g"], n_frequent=4, n_extreme=2, capacity=50
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert "-0.0" not in {repr(row.observed_value) for row in actual}


def test_notable_values_match_for_wide_and_unpivoted_input(spark):
    column_exprs = {
        "tied": "IF(id % 4 = 0, NULL, double(id % 30))",
        "smooth": "sin(id)",
        "absent": "double(NULL)",
    }
    df = derive(spark.range(3000), g="id % 3 = 0", **column_exprs)
    expected_df = notable_values(
        df.unpivot("g", list(column_exprs), "variable", "value"),
        ["g", "variable"],
        capacity=50,
    )
    actual = notable_values(
        df, ["g"], capacity=50, variables=list(column_exprs)
    ).collect()
    assert len(actual) == 80 and sorted(actual) == sorted(expected_df.collect())


def test_grouped_pairwise_missingness_uses_single_scan_and_handles_constant_columns(
    spark,
):
    column_exprs = {
        "never": "1",
        "always": "int(NULL)",
        **{f"by{n}": f"nullif(id % {n}, 0)" for n in (2, 4, 3)},
    }
    df = derive(spark.range(100), g="id < 30", **column_exprs)
    actual_df = compute_pairwise_missingness(df, list(column_exprs), ["g"])
    assert actual_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    for g, group_pdf in to_pandas(actual_df).groupby("g"):
        assert_gaps_match_brute_force(
            group_pdf.drop(columns="g"),
            to_pandas(df.where(df.g == bool(g)))[list(column_exprs)],
        )
    assert compute_pairwise_missingness(df.limit(0), list(column_exprs)).collect() == []


@pytest.mark.parametrize(
    ("shape", "correlation"),
    # A 2x3 contingency table has the same chi-square, to twelve digits, for all correlations of 0.97 and above.
    [
        *product([(2, 2), (4, 10), (10, 10), (600, 3)], [0.05, 0.6, 0.97]),
        ((2, 3), 0.05),
        ((2, 3), 0.6),
    ],
)
def test_phik_inverts_bivariate_normal_chi_square(shape, correlation):
    chi2_ratio = brute_force.normal_chi_square(
        correlation, *shape
    ) / brute_force.normal_chi_square(1, *shape)
    n = 10**6
    noise_floor = (shape[0] - 1) * (shape[1] - 1)
    max_chi2 = n * (min(shape) - 1)
    assert phik_from_chi2(
        noise_floor + chi2_ratio * (max_chi2 - noise_floor), n, *shape
    ) == pytest.approx(correlation, abs=2e-5)
    assert (
        phik_from_chi2(noise_floor, n, *shape),
        phik_from_chi2(max_chi2, n, *shape),
    ) == (0, 1)


def test_phik_recovers_known_correlation_and_detects_non_monotonic_dependence(spark):
    x, noise, independent = np.random.default_rng(0).normal(size=(3, 200_000))
    values_pdf = pd.DataFrame(
        {"x": x, "linked": 0.6 * x + 0.8 * noise, "bowl": x * x, "other": independent}
    )
    range_endpoints = [pd.DataFrame({name: [-5.0, 5.0]}) for name in ("x", "linked")]
    table = pa.Table.from_pandas(
        pd.concat([values_pdf, *range_endpoints]), preserve_index=False
    )
    df = derive(
        spark.createDataFrame(table), g="0", sign="string(x < 0)", same="'text'"
    )
    actual = phik(df, ["g"], list(values_pdf), ["sign", "same"]).collect()
    phik_with_x = {row.var_a: row.phik for row in actual if row.var_b == "x"}
    assert (
        phik_with_x["linked"] == pytest.approx(0.6, abs=0.06)
        and phik_with_x["other"] < 0.06
    )
    assert phik_with_x["sign"] == 1 and phik_with_x["same"] is None
    assert (
        phik_with_x["bowl"] > 0.9
        and abs(values_pdf.corr("spearman").at["x", "bowl"]) < 0.05
    )
