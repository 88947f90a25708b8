"""Brute-force reference implementations of the operators, for results that can't be expressed in SQL."""

from __future__ import annotations

from itertools import combinations, product
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.compare import run_sql
from windrow.queries.inputs_sql import COMPLETE_HOURS

FEATURES = ["t", "clct", "wspeed", "wdir", "hour", "month"]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_complete_hours(data_dir: str, split: str) -> pd.DataFrame:
    """Load one split of the hourly records with no missing values, including their features, ordered by time."""
    sql = f"WITH {COMPLETE_HOURS} SELECT * FROM complete WHERE split = '{split}' ORDER BY valid_time, id"
    return run_sql(sql, data_dir).to_pandas()


def load_trainable_farms(data_dir: str, min_rows: int = 7) -> dict[str, pd.DataFrame]:
    return {
        wf: rows
        for wf, rows in load_complete_hours(data_dir, "train").groupby("wf")
        if len(rows) >= min_rows
    }


def yeo_johnson(x: np.ndarray, exponent: float) -> np.ndarray:
    base = 1 + np.abs(np.asarray(x, dtype=np.longdouble))
    positive_branch = np.log(base) if exponent == 0 else (base**exponent - 1) / exponent
    negative_branch = (
        np.log(base) if exponent == 2 else (base ** (2 - exponent) - 1) / (2 - exponent)
    )
    return np.where(x >= 0, positive_branch, -negative_branch)


def yeo_johnson_log_likelihood(x: np.ndarray, exponent: float) -> float:
    return -np.log(yeo_johnson(x, exponent).var()) / 2 + (exponent - 1) * np.mean(
        np.sign(x) * np.log1p(np.abs(x))
    )


def distances(
    queries: np.ndarray, points: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    diffs = np.abs(queries[:, None] - points)
    return {
        "euclidean": np.sqrt((diffs**2).sum(2)),
        "manhattan": diffs.sum(2),
        "chebyshev": diffs.max(2),
    }[metric]


def mutual_information(a: np.ndarray, b: np.ndarray, seed: int = 0) -> float:
    """Compute the Kraskov-Stoegbauer-Grassberger estimate with three neighbours from all pairwise distances."""
    if np.ptp(a) == 0 or np.ptp(b) == 0:
        return 0.0
    jittered = np.array([a / a.std(), b / b.std()]) + 1e-10 * np.random.default_rng(
        seed
    ).normal(size=(2, len(a)))
    dists = [np.abs(values[:, None] - values) for values in jittered]
    radius = np.sort(np.maximum(*dists), axis=1)[:, 3:4]
    digamma = np.array(
        [
            np.nan,
            *(
                sum(1 / j for j in range(1, n)) - np.euler_gamma
                for n in range(1, len(a) + 1)
            ),
        ]
    )
    return max(
        digamma[len(a)]
        + digamma[3]
        - sum(digamma[(dist < radius).sum(1)].mean() for dist in dists),
        0.0,
    )


def svr_objective(
    weights: np.ndarray,
    intercept: float,
    x: np.ndarray,
    y: np.ndarray,
    cost: float,
    epsilon: float,
):
    return (
        weights @ weights / 2
        + cost * np.maximum(np.abs(y - x @ weights - intercept) - epsilon, 0).sum()
    )


def min_svr_objective(
    x: np.ndarray, y: np.ndarray, cost: float, epsilon: float
) -> float:
    """Return the minimum of the linear support vector regression objective, using the ellipsoid method."""
    n_params = x.shape[1] + 1
    design = np.column_stack([x, np.ones(len(y))])
    penalty_mask = np.arange(n_params) < n_params - 1
    centre = np.zeros(n_params)
    ellipsoid = np.eye(n_params) * 1e4
    best = np.inf
    for _ in range(60 * n_params**2):
        residual = y - design @ centre
        best = min(best, svr_objective(centre[:-1], centre[-1], x, y, cost, epsilon))
        subgradient = (
            penalty_mask * centre
            - cost * (np.sign(residual) * (np.abs(residual) > epsilon)) @ design
        )
        if subgradient @ ellipsoid @ subgradient < 1e-18:
            break
        step = ellipsoid @ subgradient / np.sqrt(subgradient @ ellipsoid @ subgradient)
        centre = centre - step / (n_params + 1)
        ellipsoid = (
            n_params**2
            / (n_params**2 - 1)
            * (ellipsoid - 2 / (n_params + 1) * np.outer(step, step))
        )
    return best


def kernel_svr_dual_objective(
    gram: np.ndarray, y: np.ndarray, cost: float, epsilon: float
) -> float:
    """Return a lower bound on the kernel SVR optimum by solving its dual with SMO on the full kernel matrix."""
    gram = np.tile(gram, (2, 2))
    linear_term = np.append(y - epsilon, y + epsilon)
    lower = np.repeat([0, -cost], len(y))
    upper = np.repeat([cost, 0], len(y))
    duals = np.zeros(len(linear_term))
    gradient = linear_term.copy()
    while True:
        i = np.where(duals < upper, gradient, -np.inf).argmax()
        violations = (duals > lower) * (gradient[i] - gradient)
        curvatures = gram[i, i] + gram.diagonal() - 2 * gram[i] + 1e-12
        if violations.max() < 1e-4:
            return duals @ linear_term - duals @ gram @ duals / 2
        j = (np.maximum(violations, 0) ** 2 / curvatures).argmax()
        step = min(
            violations[j] / curvatures[j], upper[i] - duals[i], duals[j] - lower[j]
        )
        duals[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])


def kendall_tau(a: np.ndarray, b: np.ndarray) -> float | None:
    """Compute Kendall's tau-b by comparing every pair of observations."""
    net_concordant = untied_a = untied_b = 0
    for i in range(len(a)):
        sign_a = np.sign(a[:i] - a[i])
        sign_b = np.sign(b[:i] - b[i])
        net_concordant = net_concordant + sign_a @ sign_b
        untied_a = untied_a + sign_a @ sign_a
        untied_b = untied_b + sign_b @ sign_b
    return (
        net_concordant / np.sqrt(untied_a * untied_b) if untied_a and untied_b else None
    )


def chi_square(a: pd.Series, b: pd.Series) -> tuple[float, int, int]:
    """Return Pearson's chi-square for two categorical series and the shape of their contingency table."""
    observed = pd.crosstab(a, b).to_numpy()
    expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
    return ((observed - expected) ** 2 / expected).sum(), *observed.shape


def normal_chi_square(correlation: float, n_rows: int, n_columns: int) -> float:
    """Compute the chi-square of a bivariate normal on a uniform grid over [-5, 5]^2, integrating over one variable."""
    slices_per_row = n_columns * -(-6000 // (n_rows * n_columns))
    edges = np.linspace(-5, 5, n_rows * slices_per_row + 1)
    cdf = np.vectorize(NormalDist().cdf)
    midpoints = (edges[1:] + edges[:-1]) / 2
    column_edges = np.linspace(-5, 5, n_columns + 1)
    conditional = np.diff(
        cdf(
            (column_edges - correlation * midpoints[:, None])
            / max(np.sqrt(1 - correlation**2), 1e-12)
        )
    )
    mass = np.diff(cdf(edges)).reshape(n_rows, slices_per_row)
    cell_probs = (
        mass[..., None] * conditional.reshape(n_rows, slices_per_row, -1)
    ).sum(1)
    expected = np.outer(mass.sum(1), np.diff(cdf(column_edges)))
    return ((cell_probs - expected) ** 2 / expected).sum()


def average_linkage(
    distances: pd.DataFrame,
) -> dict[tuple[str, str], tuple[int, float]]:
    """Return the merge step and distance for each pair of names in column order, recomputing all means at each step."""
    names = list(distances)
    matrix = distances.to_numpy()
    merges = {}
    clusters = [[i] for i in range(len(names))]
    for step in range(1, len(names)):
        weights = np.array(
            [
                np.bincount(cluster, minlength=len(names)) / len(cluster)
                for cluster in clusters
            ]
        )
        cluster_distances = weights @ matrix @ weights.T
        means = {
            pair: cluster_distances[pair]
            for pair in combinations(range(len(clusters)), 2)
        }
        min_distance = min(means.values())
        i, j = min(pair for pair, mean in means.items() if mean <= min_distance + 1e-9)
        merges |= {
            (names[min(pair)], names[max(pair)]): (step, means[i, j])
            for pair in product(clusters[i], clusters[j])
        }
        clusters[i] += clusters.pop(j)
    return merges
