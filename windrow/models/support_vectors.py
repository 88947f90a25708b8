"""Epsilon-insensitive support vector regression using a primal-dual Newton method (Chan, Golub and Mulet, 1999).

Each iteration needs one weighted Gram matrix and one gradient per candidate. The dual variables also give a lower bound
on the optimum, so a candidate converges only once it is provably within `tolerance` of it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from windrow.models.kernel_maps import (
    POLYNOMIAL_DEGREE,
    LandmarkSelector,
    kernel_features,
    build_kernel_map,
)
from windrow.models.learner import (
    Block,
    Candidate,
    Learner,
    ModelPart,
    DatasetProfile,
    PartialSums,
    total,
)

# The loss is not differentiable at the tube edges, so it is smoothed over a width that tracks the duality gap.
# The width shrinks by at most this factor per iteration.
SMOOTHING_DECAY = 0.2

# Maximum fraction of the distance to its bound that a dual variable may move in one iteration.
DUAL_STEP_FRACTION = 0.9

# If the duality gap stalls for this many iterations, the smoothing width was reduced too early. The candidate restarts
# from its best weights with a larger width and a slower decay.
MAX_STALLED_STEPS = 8
SMOOTHING_GROWTH = 30

# Rows are processed in chunks so that the work arrays (one value per row and problem) fit in the CPU cache.
CHUNK_ROWS, CHUNK_VALUES = 1024, 1 << 14

# Maximum size (rows times candidates) of a chunk of rows transferred together with its dual variables.
MAX_STATE_VALUES = 1 << 20


class SupportVectorLearner(Learner):
    """SVR learner that jointly solves candidates sharing a feature map. The fit fails if any exceeds `max_steps`."""

    def __init__(self, candidates: Sequence[Candidate], profile: DatasetProfile):
        super().__init__(candidates, profile)
        self.groups = self.sharing(
            lambda c: (c["kernel"], c["gamma"] if c["kernel"] == "rbf" else 0.0)
        )
        self.landmarks = LandmarkSelector(profile.n_features)
        self.carried_rows = max(MAX_STATE_VALUES // len(candidates), 1)
        self.solvers: list[_Solver] = []
        if all(kernel != "rbf" for kernel, _ in self.groups):
            self._begin()

    def measure(self, block: Block) -> PartialSums:
        if not self.solvers:
            return PartialSums([self.landmarks.measure(block)])
        sums = []
        for solver_idx, solver in enumerate(self.solvers):
            cached_state = block.memo.pop(solver_idx, None)
            if len(solver.open):
                duals = solver.open_duals(cached_state, len(block.y))
                dual_chunks = np.split(
                    duals,
                    range(solver.chunk_rows, len(block.y), solver.chunk_rows),
                    axis=2,
                )
                chunks = list(block.chunks(solver.chunk_rows))
                features = (
                    block.reused.get(
                        (solver, i), kernel_features, solver.mapping, chunk.x
                    )
                    for i, chunk in enumerate(chunks)
                )
                sums.append(total(map(solver.measure, chunks, features, dual_chunks)))
                block.memo[solver_idx] = solver.open, duals
        return PartialSums(sums)

    def update(self, totals: PartialSums) -> None:
        if not self.solvers:
            self.landmarks.update(*totals)
            if self.landmarks.done:
                self._begin()
            return
        for solver, sums in zip(self._unsettled(), totals):
            solver.update(*sums)
        self.done = not self._unsettled()

    def parts(self) -> list[ModelPart]:
        return [
            {
                "candidates": np.array(indices),
                **solver.mapping,
                "weights": solver.best[solver.problem_of],
            }
            for solver, indices in zip(self.solvers, self.groups.values())
        ]

    @staticmethod
    def predict(part: ModelPart, x: np.ndarray) -> np.ndarray:
        return (part["weights"] @ kernel_features(part, x)).T

    def _unsettled(self) -> list[_Solver]:
        return [solver for solver in self.solvers if len(solver.open)]

    def _begin(self) -> None:
        for (kernel, gamma), indices in self.groups.items():
            kernel_map = build_kernel_map(kernel, gamma, self.landmarks.points)
            self.solvers.append(
                _Solver(kernel_map, [self.candidates[i] for i in indices], self.profile)
            )


class _Solver:
    """Solver for all distinct (C, epsilon) problems that share a feature map. The last feature is the intercept.

    The loss is the mean of two absolute values, one per tube edge, each with a per-row dual variable in [-1, 1]. The
    duals are stored with their rows, and each iteration advances them from the `previous` weights and smoothing widths
    to the `current` ones.
    """

    def __init__(
        self,
        kernel_map: ModelPart,
        candidates: Sequence[Candidate],
        profile: DatasetProfile,
    ):
        # Scaling the cubic kernel by gamma is equivalent to scaling C, and the linear kernel has no gamma.
        power = POLYNOMIAL_DEGREE if kernel_map["kernel"] == "poly" else 0
        params = [
            [c["C"] * c["gamma"] ** power, c["epsilon"], c["tolerance"], c["max_steps"]]
            for c in candidates
        ]
        problems, self.problem_of = np.unique(
            np.array(params, float), axis=0, return_inverse=True
        )
        self.mapping, self.profile = kernel_map, profile
        self.cost, self.epsilon, self.tolerance, self.max_steps = problems.T
        self.open = np.arange(len(problems))
        self.chunk_rows = min(-(-CHUNK_VALUES // len(problems)), CHUNK_ROWS)
        self.best = np.zeros(
            (len(problems), len(kernel_features(kernel_map, profile.edges[:1])))
        )
        self.best[:, -1] = profile.y_mean
        self.least = np.full(len(problems), np.inf)
        self.bound = np.zeros(len(problems))
        self.stalled = np.zeros(len(problems), int)
        self.decay = np.full(len(problems), SMOOTHING_DECAY)
        self.previous = self.current = self.best.copy(), np.full(
            len(problems), profile.y_spread / 2
        )
        self.n_steps = 0

    def open_duals(
        self, cached_state: tuple[np.ndarray, np.ndarray] | None, n_rows: int
    ) -> np.ndarray:
        """Select the duals of the still-active problems from the previous iteration's `cached_state`."""
        if not self.n_steps:
            return np.zeros((2, len(self.open), n_rows), np.float32)
        problems, duals = cached_state
        return (
            duals
            if len(problems) == len(self.open)
            else duals.take(np.searchsorted(problems, self.open), axis=1)
        )

    def measure(
        self, rows: Block, features: np.ndarray, stored_duals: np.ndarray
    ) -> PartialSums:
        """Return the Hessian, negative gradient, loss and dual moments per active problem. Updates `stored_duals`."""
        edges = self._edges(self.current[0], rows, features)
        duals = stored_duals.astype(np.float64)
        buffers = ()
        if self.n_steps:
            prev_edges = self._edges(self.previous[0], rows, features)
            slopes, new_duals = _smoothed_abs_derivatives(
                prev_edges, duals, self.previous[1][self.open]
            )
            new_duals *= np.subtract(edges, prev_edges, out=prev_edges)
            new_duals += slopes
            duals *= 1 - DUAL_STEP_FRACTION
            np.maximum(
                new_duals,
                np.subtract(duals, DUAL_STEP_FRACTION, out=prev_edges),
                out=new_duals,
            )
            duals += DUAL_STEP_FRACTION
            stored_duals[:] = np.minimum(new_duals, duals, out=duals)
            buffers = slopes, new_duals
        slopes, curvatures = _smoothed_abs_derivatives(
            edges, duals, self.current[1][self.open], *buffers
        )
        neg_grad = _average_tube_edges(slopes) @ features.T
        weights = _average_tube_edges(curvatures)
        slack = np.maximum(edges[0], np.negative(edges[1], out=edges[1]), out=edges[0])
        loss = slack.clip(0, np.inf, out=slack).sum(1)
        np.negative(_average_tube_edges(duals), out=duals[1])
        moments = (
            duals.clip(0, np.inf, out=duals)
            @ np.vstack([rows.y - self.profile.y_mean, features]).T
        )
        return PartialSums(
            [_weighted_grams(features, weights), neg_grad, loss, moments]
        )

    def update(
        self,
        hessian: np.ndarray,
        neg_grad: np.ndarray,
        loss: np.ndarray,
        moments: np.ndarray,
    ) -> None:
        """Deactivate problems whose duality gap is within tolerance and take a Newton step on the rest."""
        active, cost = self.open, self.cost[self.open]
        weights, width = (array.copy() for array in self.current)
        ridge = np.arange(weights.shape[1]) < weights.shape[1] - 1
        objective = weights[active] ** 2 @ ridge / 2 + cost * loss
        prev_gap = self.least[active] - self.bound[active]
        improved = active[objective < self.least[active]]
        self.best[improved], self.least[active] = weights[improved], np.fmin(
            objective, self.least[active]
        )
        self.bound[active] = np.fmax(self._dual_objective(moments), self.bound[active])
        gap = self.least[active] - self.bound[active]

        lhs = cost[:, None, None] * hessian * (
            1 + 1e-13 * np.eye(len(ridge))
        ) + np.diag(ridge + 1e-300)
        weights[active] += np.linalg.solve(
            lhs, (cost[:, None] * neg_grad - ridge * weights[active])[..., None]
        )[..., 0]
        gap_per_row = gap / (cost * self.profile.n)
        self.stalled[active] = np.where(
            gap < 0.9 * prev_gap,
            0,
            self.stalled[active] + (width[active] < 2 * gap_per_row),
        )
        width[active] = np.clip(
            gap_per_row, self.decay[active] * width[active], width[active]
        )
        restart = self.stalled >= MAX_STALLED_STEPS
        weights[restart], width[restart] = (
            self.best[restart],
            SMOOTHING_GROWTH * width[restart],
        )
        self.stalled[restart], self.decay[restart] = 0, np.sqrt(self.decay[restart])
        self.previous, self.current, self.n_steps = (
            self.current,
            (weights, width),
            self.n_steps + 1,
        )

        objective_floor = 1e-3 * cost * self.profile.n * self.profile.y_spread
        self.open = active[
            ~(gap <= self.tolerance[active] * (self.least[active] + objective_floor))
        ]
        if (self.n_steps >= self.max_steps[self.open]).any():
            raise RuntimeError(
                f"support vector regression did not converge in {self.n_steps} steps"
            )

    def _edges(
        self, weights: np.ndarray, rows: Block, features: np.ndarray
    ) -> np.ndarray:
        """Return each row's residuals from the upper and lower edges of the epsilon tube."""
        return (
            rows.y
            - weights[self.open] @ features
            + np.multiply.outer([-1, 1], self.epsilon[self.open, None])
        )

    def _dual_objective(self, moments: np.ndarray) -> np.ndarray:
        """Return a lower bound on the optimum.

        The intercept requires the duals to sum to zero, so the sign with the larger total is scaled down.
        """
        dual_sums = moments[..., -1:]
        cost = self.cost[self.open]
        positive, negative = moments * (
            dual_sums.min(0) / np.maximum(dual_sums, 1e-300)
        )
        y_term, weights = np.split(cost[:, None] * (positive - negative), [1], axis=1)
        return (
            y_term[:, 0]
            - 2 * cost * self.epsilon[self.open] * dual_sums.min(0)[:, 0]
            - (weights**2).sum(1) / 2
        )


def _weighted_grams(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute one Gram matrix per sample-weight vector, sharing the feature products when there are many vectors."""
    if 2 * len(weights) < len(features):
        return np.array(
            [
                (scaled := features * sqrt_weights) @ scaled.T
                for sqrt_weights in np.sqrt(weights)
            ]
        )
    grams = np.empty((len(weights), len(features), len(features)))
    for i, feature in enumerate(features):
        grams[:, i, i:] = grams[:, i:, i] = weights @ (feature * features[i:]).T
    return grams


def _smoothed_abs_derivatives(
    edges: np.ndarray,
    duals: np.ndarray,
    width: np.ndarray,
    slopes: np.ndarray | None = None,
    curvatures: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slope and the primal-dual curvature of the smoothed absolute value.

    If given, `slopes` and `curvatures` are overwritten as output buffers to keep the working set in the CPU cache.
    """
    curvatures = np.square(edges, out=curvatures)
    curvatures += width[:, None] ** 2
    np.divide(1, np.sqrt(curvatures, out=curvatures), out=curvatures)
    slopes = np.multiply(edges, curvatures, out=slopes)
    dual_factor = duals * slopes
    curvatures *= np.subtract(1, dual_factor, out=dual_factor).clip(
        1e-12, np.inf, out=dual_factor
    )
    return slopes, curvatures


def _average_tube_edges(values: np.ndarray) -> np.ndarray:
    """Average the values of the two tube edges in place, overwriting `values[0]`."""
    mean = np.add(*values, out=values[0])
    mean *= 0.5
    return mean
