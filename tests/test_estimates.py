"""Test that approximate queries stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import load_complete_hours, to_pandas, load_trainable_farms
from tests.compare import assert_same_rows, run_sql
from windrow.operators.information import knn_mutual_information
from windrow.operators.splits import sample_rows
from windrow.queries import features, power_curves, quality
from windrow.queries.inputs_sql import HOURS
from windrow.queries.power_curves_sql import POWER_CURVE_BINS
from windrow.runtime import BLOCK_ROWS_KEY


def _is_quantile(
    estimate: float, values, quantile: float, tolerance: float = 0.01
) -> bool:
    return (values < estimate).mean() <= quantile + tolerance and (
        values > estimate
    ).mean() <= 1 - quantile + tolerance


def test_approx_bin_medians_are_within_tolerance(spark, odd_dir):
    hours_pdf = run_sql(
        f"WITH {HOURS} SELECT * FROM hours WHERE wspeed IS NOT NULL", odd_dir
    ).to_pandas()
    bins_pdf = run_sql(POWER_CURVE_BINS, odd_dir).to_pandas().set_index(["wf", "bin"])
    rows = power_curves.approx_power_curve_medians(spark, odd_dir).collect()
    assert len(rows) == len(bins_pdf)
    for row in rows:
        exact_bin = bins_pdf.loc[(row.wf, row.bin)]
        speeds = hours_pdf.wspeed[
            (hours_pdf.wf == row.wf)
            & hours_pdf.production.between(
                exact_bin.bin_low, exact_bin.bin_high, "right"
            )
        ]
        assert row.n_rows == len(speeds) and _is_quantile(
            row.median_wspeed, speeds, 0.5
        )


def test_samples_have_exact_size_per_farm(spark, odd_dir):
    eligible_pdf = run_sql(
        f"WITH {HOURS} SELECT * FROM hours WHERE t IS NOT NULL", odd_dir
    ).to_pandas()
    sample_pdf = to_pandas(quality.sample_hours(spark, odd_dir))
    assert sample_pdf.id.is_unique and len(
        sample_pdf.merge(eligible_pdf, on=["id", "wf", "valid_time", "t"])
    ) == len(sample_pdf)
    assert (
        sample_pdf.groupby("wf")
        .size()
        .equals(eligible_pdf.groupby("wf").size().clip(upper=20))
    )
    assert (
        sample_pdf.n_eligible == sample_pdf.wf.map(eligible_pdf.wf.value_counts())
    ).all()


def test_samples_are_uniform_and_depend_only_on_seed(spark):
    df = spark.range(40_000).selectExpr("id", "id DIV 100 AS wf")
    sample_df = sample_rows(df, ["wf"], 20, seed=1)
    assert_same_rows(
        sample_df, sample_rows(df.orderBy(-df.id).repartition(3), ["wf"], 20, seed=1)
    )
    assert abs(sample_df.where("id % 100 < 50").count() - 4000) < 150
    assert (
        abs(sample_df.intersect(sample_rows(df, ["wf"], 20, seed=2)).count() - 1600)
        < 150
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_power_transform_fit_maximizes_log_likelihood(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    farms = load_trainable_farms(data_dir, 1)
    fits = features.power_transform_fit(spark, data_dir).collect()
    assert len(fits) == 6 * len(farms)
    for fit in fits:
        x = farms[fit.wf][fit.feature].to_numpy(float)
        assert fit.n_rows == len(x)
        if np.ptp(x) == 0:
            assert (fit.exponent, fit.psi_mean, fit.psi_std) == pytest.approx(
                (1, x[0], 0)
            )
            continue
        max_log_likelihood = max(
            brute_force.yeo_johnson_log_likelihood(x, exponent)
            for exponent in np.arange(-128, 129) / 64
        )
        assert (
            brute_force.yeo_johnson_log_likelihood(x, fit.exponent)
            > max_log_likelihood - 1e-6
        )
        psi = brute_force.yeo_johnson(x, fit.exponent)
        assert (fit.psi_mean, fit.psi_std) == pytest.approx(
            (psi.mean(), psi.std()), rel=1e-9, abs=0
        )


def test_power_transformed_features_are_standardized_on_train_rows(spark, odd_dir):
    transformed_pdf = to_pandas(features.power_transform_features(spark, odd_dir))
    train_pdf = load_complete_hours(odd_dir, "train")
    test_pdf = load_complete_hours(odd_dir, "test")
    assert len(transformed_pdf) == 6 * (
        len(train_pdf) + test_pdf.wf.isin(train_pdf.wf).sum()
    )
    for (_, _, exponent), group_pdf in transformed_pdf.groupby(
        ["wf", "feature", "exponent"]
    ):
        psi = brute_force.yeo_johnson(group_pdf.x.to_numpy(), exponent)
        is_train = (group_pdf.split == "train").to_numpy()
        expected = (psi - psi[is_train].mean()) / (
            psi[is_train].std() if np.ptp(psi[is_train]) else 1
        )
        np.testing.assert_allclose(
            group_pdf.scaled, expected.astype(float), rtol=1e-7, atol=1e-7
        )


@pytest.mark.parametrize("block_rows", [50_000, 100])
def test_mutual_information_ranking_matches_brute_force_estimate(
    spark, odd_dir, configure, block_rows
):
    configure(BLOCK_ROWS_KEY, block_rows)
    farms = load_trainable_farms(odd_dir)
    ranking_pdf = to_pandas(features.mutual_information_ranking(spark, odd_dir))
    ranking_pdf = ranking_pdf.sort_values(
        ["wf", "score", "feature"], ascending=[True, False, True]
    )
    assert list(ranking_pdf["rank"]) == [1, 2, 3, 4, 5, 6] * len(farms)
    assert (ranking_pdf.score >= 0).all() and (
        ranking_pdf.score[ranking_pdf.wf.isin(["idle", "stuck"])] == 0
    ).all()
    for row in ranking_pdf[ranking_pdf.n_rows >= 200].itertuples():
        feature_and_target = (
            farms[row.wf][row.feature].to_numpy(float),
            farms[row.wf].production.to_numpy(),
        )
        expected = np.mean(
            [
                brute_force.mutual_information(*feature_and_target, seed)
                for seed in range(9)
            ]
        )
        assert row.score == pytest.approx(expected, abs=0.07)


def test_mutual_information_is_independent_of_block_size(spark, configure):
    a, noise = np.random.default_rng(8).normal(size=(2, 900))
    rows = zip(
        ["x"] * 900,
        range(900),
        a.tolist(),
        [1.0] * 900,
        a.round().tolist(),
        (a + noise).tolist(),
    )
    df = spark.createDataFrame(
        rows, "wf string, id long, a double, flat double, tied double, b double"
    )

    def compute_scores() -> dict:
        estimates_df = knn_mutual_information(df, ["wf"], ["a", "flat", "tied"], "b")
        return dict(estimates_df.select("feature", "score").collect())

    single_block_scores = compute_scores()
    configure(BLOCK_ROWS_KEY, 200)
    assert compute_scores() == single_block_scores
    assert (single_block_scores["a"], single_block_scores["flat"]) == pytest.approx(
        (brute_force.mutual_information(a, a + noise), 0), abs=1e-4
    )


def test_splines_impute_temperatures_better_than_forward_or_backward_fill(
    spark, medium_dir
):
    spline_errors_pdf = to_pandas(
        quality.spline_interpolation_errors(spark, medium_dir)
    )
    sampled_errors_pdf = to_pandas(
        quality.sampled_interpolation_errors(spark, medium_dir)
    )
    median_errors = sampled_errors_pdf.groupby("method").median_error.median()
    assert len(median_errors) == 7 and sampled_errors_pdf.n_hidden.max() == 20
    assert (
        median_errors[["polynomial", "spline", "time"]].max()
        < median_errors[["pad", "bfill"]].min()
    )
    assert (
        spline_errors_pdf.groupby("method").median_error.median().max()
        < median_errors["pad"]
    )
