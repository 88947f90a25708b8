"""Multivariate adaptive regression splines (MARS, Friedman 1991), fitted from aggregated inner products.

Each forward step adds the hinge pair that most reduces the squared error, until no pair improves R^2 by `MIN_GAIN`.
Knots are placed at feature quantiles. A step extends a Cholesky factor with its new terms and incrementally updates the
statistics of every candidate pair, so its cost is linear rather than cubic in the number of terms. Pruning needs no
pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np

from windrow.models.learner import (
    Block,
    Candidate,
    Learner,
    ModelPart,
    DatasetProfile,
    PartialSums,
    total,
)

DEFAULT_PENALTY = 3.0
MIN_GAIN = 0.001
MIN_ROWS_PER_SIDE = 8
COLLINEARITY_TOLERANCE = 1e-8


class ForwardStep(NamedTuple):
    """A selected hinge pair. Its parent is the `parent_side` term of `parent_step`, where step 0 is the intercept."""

    parent_step: int
    parent_side: int
    feature: int
    knot: float
    r2: float
    gain: float


class MarsLearner(Learner):
    """Fit MARS models, sharing one forward search among candidates that differ only in `penalty` or `max_terms`.

    A knot requires at least `least_rows` rows on each side, counting only rows where the parent term is nonzero.
    """

    def __init__(
        self,
        candidates: Sequence[Candidate],
        profile: DatasetProfile,
        least_rows: int = MIN_ROWS_PER_SIDE,
    ):
        super().__init__(candidates, profile)
        # The first knot of each feature is its minimum, where a hinge reduces to a linear term.
        self.knots = profile.edges[:-1:2].T
        self.groups = self.sharing(
            lambda c: (min(c["max_degree"], profile.n_features), c["allow_linear"])
        )
        self.searches = [
            _ForwardSearch(
                self.knots,
                profile,
                *shared_params,
                max(candidates[i]["max_terms"] for i in indices),
                least_rows,
            )
            for shared_params, indices in self.groups.items()
        ]

    def measure(self, block: Block) -> PartialSums:
        get_cached = block.reused.get
        y_mean = self.profile.y_mean
        chunks = (
            _HingeData(
                rows.x,
                rows.y - y_mean,
                partial(get_cached, (self, i), _hinges, rows.x, self.knots),
            )
            for i, rows in enumerate(block.chunks(1024))
        )
        return total(
            PartialSums([search.measure(rows) for search in self._growing()])
            for rows in chunks
        )

    def update(self, totals: PartialSums) -> None:
        for search, sums in zip(self._growing(), totals):
            search.update(sums)
        self.done = not self._growing()

    def parts(self) -> list[ModelPart]:
        """Return one part per search: the terms retained by any candidate and all `steps`, including the rejected one."""
        parts = []
        for search, indices in zip(self.searches, self.groups.values()):
            coefficients, gcv = zip(
                *_prune(
                    search.factor, [self.candidates[i] for i in indices], self.profile
                )
            )
            weights = np.column_stack(coefficients)
            weights[0] += self.profile.y_mean
            selected = np.append(0, 1 + np.flatnonzero(weights[1:].any(1)))
            terms = np.array(search.basis)[selected]
            term_params = {
                "knots": search.term_knots[terms],
                "sides": search.term_sides[terms],
                "weights": weights[selected],
            }
            diagnostics = {"gcv": np.array(gcv), "steps": np.array(search.steps)}
            parts.append(
                {"candidates": np.array(indices), **term_params, **diagnostics}
            )
        return parts

    @staticmethod
    def predict(part: ModelPart, x: np.ndarray) -> np.ndarray:
        return _evaluate_terms(x, part["knots"], part["sides"]).T @ part["weights"]

    def _growing(self) -> list[_ForwardSearch]:
        return [search for search in self.searches if not search.done]


def _hinges(x: np.ndarray, knots: np.ndarray) -> np.ndarray:
    offsets = (x[:, :, None] - knots).reshape(len(x), -1)
    return np.maximum(offsets, 0, out=offsets)


class _HingeData:
    """Features, centred targets and lazily computed hinge values at all knots, shared across forward searches."""

    def __init__(
        self, x: np.ndarray, y: np.ndarray, compute_hinges: Callable[[], np.ndarray]
    ):
        self.x = x
        self.y = y
        self._hinges = compute_hinges

    @cached_property
    def hinges(self) -> np.ndarray:
        return self._hinges()

    @cached_property
    def squares(self) -> np.ndarray:
        return self.hinges**2

    @cached_property
    def active(self) -> np.ndarray:
        return (self.hinges > 0).astype(float)


class _GramFactorization:
    """The terms' `gram` matrix, its inverse Cholesky factor `whiten`, and their inner products with the `target`."""

    def __init__(self):
        self.gram = np.zeros((0, 0))
        self.whiten = np.zeros((0, 0))
        self.target = np.zeros(0)

    def __len__(self) -> int:
        return len(self.target)

    def extend(self, gram_row: np.ndarray, target_product: float) -> bool:
        """Add a term unless it is collinear with the existing terms, and return whether it was added.

        `gram_row` holds the term's inner products with the existing terms and, last, with itself.
        """
        projection = self.whiten @ gram_row[:-1]
        residual_sq_norm = gram_row[-1] - projection @ projection
        if residual_sq_norm <= COLLINEARITY_TOLERANCE / 100 * gram_row[-1]:
            return False
        gram, inv_cholesky = np.zeros((2, len(gram_row), len(gram_row)))
        gram[:-1, :-1], gram[-1], gram[:, -1] = self.gram, gram_row, gram_row
        inv_cholesky[:-1, :-1], inv_cholesky[-1] = self.whiten, np.append(
            -projection @ self.whiten, 1
        ) / np.sqrt(residual_sq_norm)
        self.gram, self.whiten, self.target = (
            gram,
            inv_cholesky,
            np.append(self.target, target_product),
        )
        return True


class _HingeStats(NamedTuple):
    """Statistics for each candidate term (a parent times a hinge), indexed by (parent, feature, knot).

    `size` is the term's squared norm, and `narrower_side` is the parent's row count on the smaller side of the knot.
    After projecting out the current basis, `novelty` is the residual's squared norm, `fit` is its inner product with
    the target, and `with_line` is its inner product with the linear term of the same parent and feature.
    """

    size: np.ndarray
    narrower_side: np.ndarray
    novelty: np.ndarray
    fit: np.ndarray
    with_line: np.ndarray

    def without(self, known: np.ndarray, target_projection: np.ndarray) -> _HingeStats:
        """Project out orthonormal directions, given their inner products with every hinge (`known`) and the target."""
        known = known.reshape(len(target_projection), *self.size.shape)
        return self._replace(
            novelty=self.novelty - (known**2).sum(0),
            fit=self.fit - np.einsum("d,d...->...", target_projection, known),
            with_line=self.with_line - (known * known[..., :1]).sum(0),
        )


class _ForwardSearch:
    """Forward selection of MARS terms.

    Each term is a product of hinges, stored as a knot and a side (+1, -1, or 0 if unused) per feature. `basis` indexes
    the linearly independent terms, and `parents` those eligible for further interactions. Each step takes two passes
    over the data: one to extend the Cholesky factor, then one to update the statistics of all hinges.
    """

    def __init__(
        self,
        knots: np.ndarray,
        profile: DatasetProfile,
        max_degree: int,
        allow_linear: bool,
        max_terms: float,
        least_rows: int,
    ):
        self.knots = knots
        self.n = profile.n
        self.scatter = profile.y_scatter
        self.max_degree = max_degree
        self.allow_linear = allow_linear
        self.max_terms = max_terms
        self.least_rows = least_rows
        self.term_knots = np.zeros((1, len(knots)))
        self.term_sides = np.zeros((1, len(knots)))
        self.origins = [(0, 0)]
        self.basis = [0]
        self.parents = [0]
        self.factor = _GramFactorization()
        self.n_projected = 0
        self.standing = _HingeStats(
            *np.zeros((len(_HingeStats._fields), 0, *knots.shape))
        )
        self.steps: list[ForwardStep] = []
        self.done = False

    def measure(self, rows: _HingeData) -> PartialSums:
        terms = _evaluate_terms(rows.x, self.term_knots, self.term_sides)
        basis = terms[self.basis]
        if len(self.factor) < len(basis):
            return PartialSums(
                [
                    basis[len(self.factor) :] @ basis.T,
                    basis[len(self.factor) :] @ rows.y,
                ]
            )
        old_parents, new_parents = np.split(
            terms[self.parents], [len(self.standing.size)]
        )
        sums = [
            ((self.factor.whiten[self.n_projected :] @ basis)[:, None] * old_parents)
            @ rows.hinges
        ]
        if len(new_parents):
            sums += [
                (new_parents[:, None] * basis) @ rows.hinges,
                new_parents * rows.y @ rows.hinges,
                new_parents**2 @ rows.hinges,
            ]
            sums += [
                new_parents**2 @ rows.squares,
                np.sign(new_parents) @ rows.active,
                np.sign(new_parents).sum(1),
            ]
        return PartialSums(sums)

    def update(self, sums: PartialSums) -> None:
        if len(self.factor) < len(self.basis):
            self._extend_factor(*sums)
            return
        target_projection = self.factor.whiten @ self.factor.target
        self.standing = self.standing.without(
            sums[0], target_projection[self.n_projected :]
        )
        if len(sums) > 1:
            new_parent_stats = self._first_standing(*sums[2:]).without(
                (self.factor.whiten @ sums[1]).swapaxes(0, 1), target_projection
            )
            self.standing = _HingeStats(
                *map(np.concatenate, zip(self.standing, new_parent_stats))
            )
        self.n_projected = len(target_projection)
        self._choose(target_projection @ target_projection)

    def _extend_factor(
        self, gram_rows: np.ndarray, target_products: np.ndarray
    ) -> None:
        selected = list(range(len(self.factor)))
        for index, (gram_row, target_product) in enumerate(
            zip(gram_rows, target_products), len(selected)
        ):
            if self.factor.extend(gram_row[[*selected, index]], target_product):
                selected.append(index)
        self.basis = [self.basis[index] for index in selected]
        self.done = len(selected) >= self.max_terms or len(selected) == self.n_projected

    def _first_standing(self, *sums: np.ndarray) -> _HingeStats:
        target_products, parent_products, sq_norm, n_above = (
            values.reshape(-1, *self.knots.shape) for values in sums[:-1]
        )
        linear_products = sq_norm + (self.knots - self.knots[:, :1]) * parent_products
        return _HingeStats(
            sq_norm,
            np.minimum(n_above, sums[-1][:, None, None] - n_above),
            sq_norm,
            target_products,
            linear_products,
        )

    def _choose(self, explained_ss: float) -> None:
        """Select the hinge pair with the highest gain, and stop the search if that gain is below `MIN_GAIN`.

        Given its parent, a pair spans a linear component and an orthogonalised hinge, whose gains are additive.
        """
        sq_norm, min_side_count, residual_sq_norm, target_products, linear_products = (
            self.standing
        )
        feature_is_unused = (self.term_sides[self.parents] == 0)[:, :, None]
        linear_is_eligible = feature_is_unused & (
            residual_sq_norm[..., :1] > COLLINEARITY_TOLERANCE * sq_norm[..., :1]
        )
        linear_sq_norm = np.where(linear_is_eligible, residual_sq_norm[..., :1], np.inf)
        hinge_sq_norm = residual_sq_norm - linear_products**2 / linear_sq_norm
        hinge_target_products = (
            target_products
            - linear_products * target_products[..., :1] / linear_sq_norm
        )
        hinge_is_eligible = (
            feature_is_unused
            & (min_side_count >= self.least_rows)
            & (hinge_sq_norm > COLLINEARITY_TOLERANCE * sq_norm)
        )
        gains = target_products[
            ..., :1
        ] ** 2 / linear_sq_norm + hinge_target_products**2 / np.where(
            hinge_is_eligible, hinge_sq_norm, np.inf
        )

        parent_index, feature, knot = np.unravel_index(
            np.argmax(gains >= gains.max() * (1 - 1e-9)), gains.shape
        )
        parent = self.parents[parent_index]
        gain = max(min(gains.max(), self.scatter - explained_ss), 0)
        variance_ratios = np.array([explained_ss + gain, gain]) / (self.scatter or 1)
        self.steps.append(
            ForwardStep(
                *self.origins[parent],
                feature,
                self.knots[feature, knot],
                *variance_ratios,
            )
        )
        self.done = not self.steps[-1].gain >= MIN_GAIN
        if self.done:
            return
        errors = self.scatter - explained_ss - gains[parent_index, feature, [0, knot]]
        linear_gcv, hinge_gcv = _gcv(
            errors, len(self.basis) + np.array([1, 2]), self.n, DEFAULT_PENALTY
        )
        if linear_is_eligible[parent_index, feature, 0] and (
            knot == 0 or (self.allow_linear and linear_gcv <= hinge_gcv)
        ):
            self._add_term(parent, feature, 0, 1, is_new=True)
        else:
            self._add_term(parent, feature, knot, 1, is_new=True)
            self._add_term(
                parent,
                feature,
                knot,
                -1,
                is_new=linear_is_eligible[parent_index, feature, 0],
            )

    def _add_term(
        self, parent: int, feature: int, knot: int, side: int, is_new: bool
    ) -> None:
        """Add a term. A collinear term (`is_new` is False) is excluded from the basis but can still be a parent."""
        is_parent = np.count_nonzero(self.term_sides[parent]) + 1 < self.max_degree
        if not (is_new or is_parent):
            return
        if is_new:
            self.basis.append(len(self.origins))
        if is_parent:
            self.parents.append(len(self.origins))
        self.origins.append((len(self.steps), side))
        self.term_knots = np.vstack([self.term_knots, self.term_knots[parent]])
        self.term_sides = np.vstack([self.term_sides, self.term_sides[parent]])
        self.term_knots[-1, feature], self.term_sides[-1, feature] = (
            self.knots[feature, knot],
            side,
        )


def _prune(
    factor: _GramFactorization, candidates: Sequence[Candidate], profile: DatasetProfile
) -> list[tuple[np.ndarray, float]]:
    """Return each candidate's coefficients with the lowest generalised cross-validation (GCV) error, and that error."""
    sizes = [int(min(candidate["max_terms"], len(factor))) for candidate in candidates]
    paths = {size: _backward_elimination_path(factor, size) for size in set(sizes)}
    best_fits = []
    for candidate, size in zip(candidates, sizes):
        coefficients, explained_ss = paths[size]
        gcv = _gcv(
            np.maximum(profile.y_scatter - explained_ss, 0),
            np.arange(1, size + 1),
            profile.n,
            candidate["penalty"],
        )
        best_fits.append((coefficients[gcv.argmin()], gcv.min()))
    return best_fits


def _backward_elimination_path(
    factor: _GramFactorization, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients and explained sum of squares for 1 to `size` terms, using backward elimination.

    Each step drops the least useful term with a rank-one update of the inverse Gram matrix. The inverse is recomputed
    after a quarter of the terms are dropped, to limit accumulated rounding error.
    """
    gram = factor.gram + 1e-13 * np.diag(factor.gram.diagonal())
    coefficients = np.zeros((size, len(gram)))
    selected = np.arange(size)
    while len(selected):
        inverse = np.linalg.inv(gram[np.ix_(selected, selected)])
        for _ in range(len(selected) // 4 + 1):
            coefficients[len(selected) - 1, selected] = solution = (
                inverse @ factor.target[selected]
            )
            drop_index = (
                1 + (solution**2 / inverse.diagonal())[1:].argmin()
                if len(selected) > 1
                else 0
            )
            keep_mask = np.arange(len(selected)) != drop_index
            column = inverse[drop_index]
            inverse = (inverse - np.outer(column, column / column[drop_index]))[
                keep_mask
            ][:, keep_mask]
            selected = selected[keep_mask]
    return coefficients, (
        (2 * factor.target - coefficients @ factor.gram) * coefficients
    ).sum(1)


def _evaluate_terms(x: np.ndarray, knots: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Evaluate every term on every row, returning an array of shape (n_terms, n_rows)."""
    values = np.ones((len(knots), len(x)))
    for feature_values, feature_knots, feature_sides in zip(x.T, knots.T, sides.T):
        term_indices = feature_sides.nonzero()[0]
        values[term_indices] *= np.maximum(
            feature_sides[term_indices, None]
            * (feature_values - feature_knots[term_indices, None]),
            0,
        )
    return values


def _gcv(errors: np.ndarray, n_terms: np.ndarray, n: int, penalty: float) -> np.ndarray:
    """Return the GCV error, or infinity where the terms and their knots exhaust the degrees of freedom."""
    dof_fraction = 1 - (n_terms + penalty * (n_terms - 1) / 2) / n
    return np.where(
        dof_fraction > 0,
        errors / (n * np.where(dof_fraction > 0, dof_fraction, 1) ** 2),
        np.inf,
    )
