"""Interpretable models: a piecewise linear power curve, a MARS forward pass trace and a linear SVR."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from windrow.functions.statistics import has_multiple_values
from windrow.models.algorithms import ALGORITHMS
from windrow.models.learner import ModelPart
from windrow.models.splines import MIN_GAIN, MarsLearner, ForwardStep
from windrow.models.support_vectors import SupportVectorLearner
from windrow.models.training import describe_models, fit_models
from windrow.operators.blocks import Columns
from windrow.operators.frames import derive, aggregate_by
from windrow.operators.lookup import attach
from windrow.operators.scaling import with_scaled_vector

_TERM_KINDS = {0: "intercept", 1: "above", -1: "below"}


def fit_hinge_terms(
    df: DataFrame, keys: Sequence[str], feature: str, target: str, max_terms: int
) -> DataFrame:
    """Fit a pruned regression spline of `target` on a single feature for each group.

    Returns one row per `term`, up to `max_terms` per group. A term of `kind` 'above' is max(0, x - `knot`), and a term
    of `kind` 'below' is max(0, `knot` - x).
    """
    candidates = ALGORITHMS["MARS"].candidates(
        {"allow_linear": [False], "max_terms": [max_terms]}
    )

    def extract_terms(part: ModelPart) -> Columns:
        knots = part["knots"][:, 0]
        sides = part["sides"][:, 0]
        weights = part["weights"][:, 0]
        hinge_indices = sorted(
            np.flatnonzero(weights[1:]) + 1,
            key=lambda term: (knots[term], -sides[term]),
        )
        return {
            "term": np.arange(len(hinge_indices) + 1),
            "kind": [_TERM_KINDS[side] for side in sides[[0, *hinge_indices]]],
            "knot": [None, *knots[hinge_indices]],
            "coefficient": weights[[0, *hinge_indices]],
            "gcv": part["gcv"].repeat(len(hinge_indices) + 1),
        }

    train_df = derive(df, x=f"array({feature})", y=target)
    models_df = fit_models(
        train_df, keys, lambda _key, profile: MarsLearner(candidates, profile)
    )
    return describe_models(
        models_df,
        keys,
        extract_terms,
        "term int, kind string, knot double, coefficient double, gcv double",
    )


def trace_spline_forward_pass(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Return one row per `step` of each group's MARS forward pass, allowing two-way interactions.

    Each step multiplies the hinge pair of a `feature` at a `knot` by the `parent_side` term of `parent_step`, or by 1
    if `parent_step` is 0. `r2` is the cumulative fraction of variance explained, and `gain` is its increase. The trace
    ends with the first step whose gain or unexplained fraction is below `MIN_GAIN`. Groups with a constant target are
    omitted.
    """
    candidates = ALGORITHMS["MARS"].candidates(
        {"max_degree": [2], "allow_linear": [False]}
    )

    def extract_steps(part: ModelPart) -> Columns:
        all_r2 = ForwardStep(*part["steps"].T).r2
        steps = ForwardStep(
            *part["steps"][np.append(True, all_r2[:-1] <= 1 - MIN_GAIN)].T
        )
        return steps._asdict() | {
            "step": np.arange(1, len(steps.r2) + 1),
            "feature": [features[int(feature)] for feature in steps.feature],
            "parent_side": [
                _TERM_KINDS[side] if side else None for side in steps.parent_side
            ],
        }

    nonconstant_keys_df = (
        aggregate_by(df, keys, varies=has_multiple_values(target))
        .filter("varies")
        .select(*keys)
    )
    train_df = derive(
        attach(df, nonconstant_keys_df, keys),
        x=f"CAST(array({', '.join(features)}) AS array<double>)",
        y=target,
    )
    models_df = fit_models(
        train_df,
        keys,
        lambda _key, profile: MarsLearner(candidates, profile, least_rows=0),
    )
    schema = "step int, feature string, knot double, parent_step int, parent_side string, r2 double, gain double"
    return describe_models(models_df, keys, extract_steps, schema)


def fit_linear_svr(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    cost: float,
    epsilon: float,
) -> DataFrame:
    """Fit a linear support vector regression on standardised features for each group.

    Returns the `intercept`, one `w_<feature>` weight per feature and the final `objective` value.
    """
    candidates = ALGORITHMS["SVM"].candidates(
        {"kernel": ["linear"], "C": [cost], "epsilon": [epsilon]}
    )
    train_df = derive(with_scaled_vector(df, keys, features, centred=True), y=target)
    models_df = fit_models(
        train_df, keys, lambda _key, profile: SupportVectorLearner(candidates, profile)
    )
    weights_df = describe_models(
        models_df, keys, lambda part: {"w": part["weights"]}, "w array<double>"
    )

    feature_indices = range(len(features))
    prediction_expr = " + ".join(
        [f"w[{len(features)}]", *(f"w[{i}] * x[{i}]" for i in feature_indices)]
    )
    squared_norm_expr = " + ".join(f"max(w[{i}] * w[{i}])" for i in feature_indices)
    return aggregate_by(
        attach(train_df, weights_df, keys),
        keys,
        n_rows="count(*)",
        intercept=f"max(w[{len(features)}])",
        **{f"w_{name}": f"max(w[{i}])" for i, name in enumerate(features)},
        objective=f"({squared_norm_expr}) / 2 + {cost}D * sum(greatest(abs(y - ({prediction_expr})) - {epsilon}D, 0D))",
    )
