"""Unit tests for the learners: fit quality and invariance to how rows are partitioned into blocks."""

from __future__ import annotations

import pickle
from unittest import mock

import numpy as np
import pytest

from tests.brute_force import (
    kernel_svr_dual_objective,
    min_svr_objective,
    svr_objective,
)
from windrow.models import forest, network, support_vectors
from windrow.models.algorithms import ALGORITHMS, format_grid
from windrow.models.kernel_maps import kernel_features
from windrow.models.learner import (
    N_BINS,
    Block,
    DatasetProfile,
    PartialSums,
    condensed,
    deserialize_model,
    predict_all,
    serialize_model,
    total,
)
from windrow.models.node_sums import NodeHistograms, sum_by_slot
from windrow.models.splines import MIN_GAIN, ForwardStep

LEARNED_ALGORITHMS = ["MARS", "RF", "SVM", "ANN"]
CLIP_INPUTS_GRID = {"clip_inputs": [False, True]}
LINEAR_KERNEL_GRID = {"kernel": ["linear"]}


def fit(alg: str, grid: dict, x: np.ndarray, y: np.ndarray, n_blocks: int = 1) -> list:
    dataset = Block(np.arange(len(y)), x, y)
    algorithm = ALGORITHMS[alg]
    learner = algorithm.learner(algorithm.candidates(grid), DatasetProfile.of(dataset))
    blocks = [dataset.take(slice(i, None, n_blocks)) for i in range(n_blocks)]
    while not learner.done:
        input_blocks = (
            blocks
            if n_blocks == 1 or learner.carried_rows
            else [block.take(slice(None)) for block in blocks]
        )
        learner.update(
            PartialSums(map(condensed, total(map(learner.measure, input_blocks))))
        )
    return deserialize_model(serialize_model(learner.model()))


def fit_and_predict(
    alg: str,
    grid: dict,
    x: np.ndarray,
    y: np.ndarray,
    x_test: np.ndarray,
    n_blocks: int = 1,
) -> np.ndarray:
    return predict_all(ALGORITHMS[alg].learner, fit(alg, grid, x, y, n_blocks), x_test)


def power_curve(
    n: int, n_features: int = 2, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, n_features))
    return x, 10 / (1 + np.exp(-3 * x[:, 0])) * (
        1 + 0.1 * np.sin(x[:, 1])
    ) + rng.normal(0, 0.3, n)


@pytest.mark.parametrize("n_blocks", [1, 3])
@pytest.mark.parametrize("alg", LEARNED_ALGORITHMS)
def test_learns_a_power_curve(alg, n_blocks):
    x_test, y_test = power_curve(500, seed=1)
    errors = (
        fit_and_predict(alg, {}, *power_curve(1500), x_test, n_blocks)[:, 0] - y_test
    )
    assert np.sqrt(np.mean(errors**2)) < 0.2 * y_test.std()


@pytest.mark.parametrize("alg", LEARNED_ALGORITHMS)
def test_multi_block_fit_matches_single_block_fit(alg):
    (x, y), grid = power_curve(600, 3), ALGORITHMS[alg].grid
    np.testing.assert_allclose(
        fit_and_predict(alg, grid, x, y, x, 4),
        fit_and_predict(alg, grid, x, y, x),
        atol=1e-3,
    )


@pytest.mark.parametrize("alg", ["RF", "MARS", "ANN"])
def test_single_candidate_fit_matches_grid_fit(alg):
    x, y = power_curve(300)
    grid = (
        {"n_neurons": [4, 9], "epochs": [3, 12]}
        if alg == "ANN"
        else ALGORITHMS[alg].grid
    )
    grid_predictions = fit_and_predict(alg, grid, x, y, x)
    candidates = ALGORITHMS[alg].candidates(grid)
    for i in range(0, len(candidates), len(candidates) // 12 + 1):
        single_predictions = fit_and_predict(
            alg, {name: [value] for name, value in candidates[i].items()}, x, y, x
        )
        np.testing.assert_allclose(
            single_predictions[:, 0], grid_predictions[:, i], atol=1e-5
        )


@pytest.mark.parametrize("alg", LEARNED_ALGORITHMS)
def test_degenerate_datasets_give_finite_and_sensible_predictions(alg):
    x, y = power_curve(30)
    x_extreme = np.array([[0.0, 0.0], [1e9, -1e9]])
    grid = {**ALGORITHMS[alg].grid, **({} if alg == "RF" else CLIP_INPUTS_GRID)}
    for inputs, target in [
        (x[:1], y[:1]),
        (x[:2], y[:2]),
        (0 * x, y),
        (x, 0 * y),
        (x[:, [0, 0]], y),
    ]:
        unclipped, clipped = (
            fit_and_predict(alg, grid, inputs, target, x_extreme).reshape(-1, 2).T
        )
        assert np.isfinite(unclipped).all() and np.abs(clipped).max() < 100
    np.testing.assert_allclose(
        fit_and_predict(alg, {}, x, 0 * y + 4.1, x), 4.1, atol=1e-6
    )


def test_profile_has_exact_quantiles():
    x, y = power_curve(4000)
    profile = DatasetProfile.of(Block(np.arange(4000), x, y))
    assert (profile.n, profile.y_mean, profile.y_spread) == pytest.approx(
        (4000, y.mean(), y.std())
    )
    np.testing.assert_allclose(
        profile.edges, np.quantile(x, np.linspace(0, 1, N_BINS + 1), axis=0), rtol=1e-12
    )


@pytest.mark.parametrize(
    ("alg", "grid"), [("MARS", {}), ("SVM", LINEAR_KERNEL_GRID), ("ANN", {})]
)
def test_models_extrapolate_unless_inputs_are_clipped(alg, grid):
    x = np.linspace(-1.7, 1.7, 300)[:, None]
    (_, at_boundary), (extrapolated, clipped) = fit_and_predict(
        alg, grid | CLIP_INPUTS_GRID, x, 2 * x[:, 0], np.array([[1.7], [10.0]])
    )
    assert extrapolated == pytest.approx(
        20, rel=0.3 if alg == "ANN" else 0.01
    ) and clipped == pytest.approx(at_boundary)


def test_mars_requires_degree_two_to_fit_an_interaction():
    x = np.random.default_rng(2).normal(size=(2000, 3))
    y = np.maximum(x[:, 0], 0) * np.maximum(-x[:, 2], 0)
    predictions = fit_and_predict(
        "MARS", {"max_degree": [1, 2], "max_terms": [1, 24]}, x, y, x
    )
    np.testing.assert_allclose(predictions[:, [0, 2]], y.mean())
    additive_error, interaction_error = (
        (predictions[:, [1, 3]] - y[:, None]) ** 2
    ).mean(0) / y.var()
    assert additive_error > 0.3 and interaction_error < 0.005


def test_mars_adds_terms_until_gain_falls_below_threshold():
    x = np.random.default_rng(4).uniform(-1, 1, (6000, 6))
    y = np.abs(x * 4 % 2 - 1).sum(1)
    (unlimited,), (limited,) = fit("MARS", {}, x, y), fit(
        "MARS", {"max_terms": [24]}, x, y
    )
    gains = ForwardStep(*unlimited["steps"].T).gain
    assert len(unlimited["weights"]) > 42 and len(limited["weights"]) <= 24
    assert gains[:-1].min() >= MIN_GAIN > gains[-1]
    unlimited_error, limited_error = (
        (ALGORITHMS["MARS"].learner.predict(part, x)[:, 0] - y).var()
        for part in (unlimited, limited)
    )
    assert unlimited_error < 0.03 * y.var() < limited_error / 5


def test_svm_step_cost_and_state_size_are_constant_across_iterations():
    block = Block(np.arange(300), *power_curve(300))
    learner = support_vectors.SupportVectorLearner(
        ALGORITHMS["SVM"].candidates(LINEAR_KERNEL_GRID), DatasetProfile.of(block)
    )
    call_counts, state_sizes = [], []
    while not learner.done:
        with mock.patch.object(
            learner.solvers[0], "_edges", wraps=learner.solvers[0]._edges
        ) as residuals_spy:
            learner.update(learner.measure(block))
        serialized = pickle.dumps((learner, block))
        learner, block = pickle.loads(serialized)
        call_counts.append(residuals_spy.call_count)
        state_sizes.append(len(serialized))
    assert (
        len(call_counts) > 8
        and call_counts == [1] + [2] * (len(call_counts) - 1)
        and max(state_sizes) < 1.02 * state_sizes[0]
    )


def test_ann_update_matches_numerical_gradient_of_unscaled_mse(monkeypatch):
    monkeypatch.setattr(network, "BATCHES_PER_EPOCH", 1)
    x, y = power_curve(40)
    block = Block(np.arange(40), x, 7 * y + 20)
    learner = network.NeuralNetworkLearner(
        ALGORITHMS["ANN"].candidates({"n_neurons": [5], "epochs": [1]}),
        DatasetProfile.of(block),
    )
    initial_weights = learner.weights[0].copy()
    learner.update(learner.measure(block))
    (part,) = learner.parts()
    perturbations = 1e-5 * np.eye(len(initial_weights))
    errors_plus, errors_minus = (
        learner.predict(part | {"weights": initial_weights + sign * perturbations}, x)
        - block.y[:, None]
        for sign in (1, -1)
    )
    gradient = (errors_plus**2 - errors_minus**2).mean(0) / 2e-5
    assert np.abs(gradient).max() > 1
    np.testing.assert_allclose(
        part["weights"][0] - initial_weights, -0.003 * gradient, rtol=1e-4, atol=1e-6
    )


@pytest.mark.parametrize("unit", [1e-9, 1e-3, 1e3, 1e30])
def test_ann_fits_targets_of_any_scale(unit):
    x, y = power_curve(300)
    assert (
        np.sqrt(
            np.mean((fit_and_predict("ANN", {}, x, unit * y, x)[:, 0] / unit - y) ** 2)
        )
        < 0.2 * y.std()
    )


@pytest.mark.parametrize("seed", range(24))
def test_linear_svm_converges_to_optimum(seed):
    x, y = power_curve([7, 12, 60, 400][seed % 4], seed=seed)
    y = [y, np.maximum(y - 8, 0), 2 * x[:, 0], 0 * y, y / 500, y.round()][seed % 6]
    *weights, intercept = fit(
        "SVM", {**LINEAR_KERNEL_GRID, "C": [5], "epsilon": [0.01]}, x, y
    )[0]["weights"][0]
    objective = svr_objective(np.array(weights), intercept, x, y, 5, 0.01)
    assert objective <= 1.003 * min_svr_objective(x, y, 5, 0.01) + 0.003


@pytest.mark.parametrize("kernel", ["poly", "rbf"])
def test_kernel_feature_maps_match_full_kernel_matrix(kernel):
    x, y = power_curve(200)
    gram = (
        (0.3 * x @ x.T) ** 3
        if kernel == "poly"
        else np.exp(-0.3 * ((x[:, None] - x) ** 2).sum(2))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    exact_map = eigenvectors[:, eigenvalues > 1e-9] * np.sqrt(
        eigenvalues[eigenvalues > 1e-9]
    )
    expected = fit_and_predict("SVM", LINEAR_KERNEL_GRID, exact_map, y, exact_map)
    assert (
        np.abs(
            fit_and_predict("SVM", {"kernel": [kernel], "gamma": [0.3]}, x, y, x)
            - expected
        ).mean()
        < 0.03 * y.std()
    )


@pytest.mark.parametrize("kernel", ["linear", "poly", "rbf"])
def test_svm_objective_is_within_one_percent_of_dual_optimum(kernel):
    x, y = power_curve(150)
    grams = {
        "linear": x @ x.T,
        "poly": (0.1 * x @ x.T) ** 3,
        "rbf": np.exp(-0.1 * ((x[:, None] - x) ** 2).sum(2)),
    }
    (part,) = fit("SVM", {"kernel": [kernel]}, x, y)
    *weights, intercept = part["weights"][0]
    scale = 0.1**1.5 if kernel == "poly" else 1
    objective = svr_objective(
        np.array(weights) / scale,
        intercept,
        scale * kernel_features(part, x)[:-1].T,
        y,
        10,
        0.01,
    )
    assert (
        1 - 1e-9
        <= objective / kernel_svr_dual_objective(grams[kernel], y, 10, 0.01)
        <= 1.01
    )


def test_svm_scores_are_stable_under_tighter_tolerance():
    (x, y), (x_test, y_test), grid = (
        power_curve(300),
        power_curve(300, seed=1),
        ALGORITHMS["SVM"].grid,
    )
    default_scores, strict_scores = (
        100
        * np.abs(
            fit_and_predict("SVM", {**grid, **overrides}, x, y, x_test)
            - y_test[:, None]
        ).sum(0)
        / y_test.sum()
        for overrides in ({}, {"tolerance": [1e-7], "max_steps": [5000]})
    )
    np.testing.assert_allclose(default_scores, strict_scores, atol=0.15)
    assert strict_scores[default_scores.argmin()] == pytest.approx(
        strict_scores.min(), abs=0.005
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        fit("SVM", {"max_steps": [3]}, x, y)


def test_forest_growth_limits_reduce_leaf_count():
    x, y = power_curve(800)

    def count_leaves(**overrides) -> int:
        single_tree_grid = {
            "n_estimators": [1],
            "max_depth": [30],
            "min_samples_leaf": [0.0],
        }
        return len(
            np.unique(fit_and_predict("RF", single_tree_grid | overrides, x, y, x))
        )

    assert (
        count_leaves() > 300
        and count_leaves(max_depth=[2]) == 4
        and 3 <= count_leaves(min_samples_leaf=[0.2]) <= 5
    )
    assert (
        count_leaves(min_samples_split=[0.8]),
        count_leaves(min_samples_leaf=[1.0]),
    ) == (2, 1)


def test_best_splits_match_exhaustive_search():
    rng = np.random.default_rng(3)
    node = rng.integers(20, size=600)
    bins = rng.integers(N_BINS, size=(600, 3))
    y = rng.integers(-50, 50, 600)
    slots = ((node[:, None] * 3 + np.arange(3)) * N_BINS + bins).ravel()
    splits = NodeHistograms(
        *sum_by_slot(slots, np.ones(1800), y.repeat(3)),
        20,
        3,
        max_features=2,
        min_leaf=4,
    ).condense()

    def compute_gain(node_mask: np.ndarray, feature: int, last_left_bin: int) -> float:
        left, right = (
            y[node_mask & ((bins[:, feature] <= last_left_bin) == is_left)]
            for is_left in (True, False)
        )
        is_valid = min(len(left), len(right)) >= 4
        return is_valid and y[node_mask].var() * node_mask.sum() - left.var() * len(
            left
        ) - right.var() * len(right)

    for node_id in range(20):
        best_gain = max(
            compute_gain(node == node_id, feature, split_bin)
            for feature in range(2)
            for split_bin in range(N_BINS)
        )
        selected_gain = compute_gain(
            node == node_id, splits.draw[node_id], splits.last_left_bin[node_id]
        )
        assert [splits.gain[node_id], selected_gain] == pytest.approx(
            [best_gain, best_gain]
        )


def test_forest_is_independent_of_row_and_node_partitioning(monkeypatch):
    x, y = power_curve(3000, 9)
    x = np.column_stack([np.arange(3000) % 5, 0 * y, x[:, ::-1]])
    grid = {
        "max_features": [1, 3, 11],
        "min_samples_leaf": [0.001],
        "n_estimators": [5],
    }
    baseline = fit_and_predict("RF", grid, x, y, x)
    monkeypatch.setattr(forest, "NODES_PER_TASK", 7)
    np.testing.assert_array_equal(
        fit_and_predict("RF", grid, x, y, x, n_blocks=5), baseline
    )
    assert np.sqrt(np.mean((baseline[:, -1] - y) ** 2)) < 0.2 * y.std()
    assert fit("RF", {}, x, y)[0]["importance"].argmax() == 10


def test_grids_have_all_combinations_and_round_trip_through_strings():
    sizes = {
        alg: len(algorithm.candidates(algorithm.grid))
        for alg, algorithm in ALGORITHMS.items()
    }
    assert sizes == {"KNN": 100, "MARS": 42, "RF": 864, "SVM": 420, "ANN": 1}
    for algorithm in ALGORITHMS.values():
        assert [
            algorithm.parse(text) for text in format_grid(algorithm.grid)
        ] == algorithm.candidates(algorithm.grid)


def test_invalid_parameters_fall_back_to_defaults():
    parsed = ALGORITHMS["KNN"].parse(
        "n_neighbors=2.5;metric=Manhattan;weights=;algorithm=kd_tree;nonsense"
    )
    assert parsed == ALGORITHMS["KNN"].parse("") | {"metric": "manhattan"}


def test_large_valid_parameters_are_not_capped():
    parsed = ALGORITHMS["RF"].parse(
        "max_depth=200;n_estimators=5000;min_samples_leaf=2"
    )
    assert parsed == ALGORITHMS["RF"].parse("") | {
        "max_depth": 200,
        "n_estimators": 5000,
    }
    x, y = power_curve(500)
    grid = {"n_estimators": [1], "min_samples_leaf": [0.0], "max_depth": [9, 200]}
    n_shallow_leaves, n_deep_leaves = (
        len(np.unique(values)) for values in fit_and_predict("RF", grid, x, y, x).T
    )
    assert n_deep_leaves > n_shallow_leaves
