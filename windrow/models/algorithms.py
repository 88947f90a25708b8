"""Supported algorithms, with their hyper-parameters and search grids."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

from windrow.models.forest import RandomForestLearner
from windrow.models.learner import Candidate, Learner
from windrow.models.network import NeuralNetworkLearner
from windrow.models.splines import DEFAULT_PENALTY, MarsLearner
from windrow.models.support_vectors import SupportVectorLearner

Grid = Mapping[str, Sequence]
"""The values to search for each hyper-parameter. Omitted hyper-parameters keep their defaults."""

_POSITIVE = math.ulp(0.0)


@dataclass(frozen=True)
class NumericParam:
    """A numeric hyper-parameter and its valid range. An integer default restricts it to integer values."""

    default: float
    least: float
    most: float = math.inf

    def parse(self, text: str) -> float | None:
        """Parse `text` as a number, returning None if it is invalid or out of range."""
        try:
            value = float(text)
        except ValueError:
            return None
        is_valid = (
            math.isfinite(value)
            and self.least <= value <= self.most
            and type(self.default)(value) == value
        )
        return type(self.default)(value) if is_valid else None


@dataclass(frozen=True)
class CategoricalParam:
    """A hyper-parameter with a fixed set of allowed values. The first is the default."""

    values: tuple

    @property
    def default(self):
        """The value to use if none is given."""
        return self.values[0]

    def parse(self, text: str):
        """Return the allowed value that matches `text` case-insensitively, or None."""
        return next(
            (
                value
                for value in self.values
                if _format_value(value) == text.strip().lower()
            ),
            None,
        )


@dataclass(frozen=True)
class Algorithm:
    """A learner, its hyper-parameters and search grid. KNN has no learner because its model is the training data."""

    learner: type[Learner] | None
    parameters: Mapping[str, NumericParam | CategoricalParam]
    grid: Grid

    def candidates(self, grid: Grid, params: str = "") -> list[Candidate]:
        """Return all grid combinations, varying the last parameter fastest. `params` sets those not in the grid."""
        if unknown := set(grid) - set(self.parameters):
            raise ValueError(
                f"unknown hyper-parameters {sorted(unknown)}; choose from {list(self.parameters)}"
            )
        fixed_params = self.parse(params)
        return [
            fixed_params | dict(zip(grid, values)) for values in product(*grid.values())
        ]

    def parse(self, params: str) -> Candidate:
        """Parse `name=value;...` into a candidate, ignoring unknown names and defaulting missing or invalid values."""
        raw_values = dict(
            pair.split("=", 1) for pair in params.split(";") if "=" in pair
        )
        values = {
            name: parameter.parse(raw_values.get(name, ""))
            for name, parameter in self.parameters.items()
        }
        return {
            name: self.parameters[name].default if value is None else value
            for name, value in values.items()
        }


def format_candidate(candidate: Candidate) -> str:
    """Format a candidate as `name=value;...`."""
    return ";".join(
        f"{name}={_format_value(value)}" for name, value in candidate.items()
    )


def format_grid(grid: Grid) -> list[str]:
    """Format every grid combination as a string, in the same order as `Algorithm.candidates`."""
    return [
        format_candidate(dict(zip(grid, values))) for values in product(*grid.values())
    ]


def _format_value(value) -> str:
    return (
        np.format_float_positional(value, trim="-")
        if isinstance(value, float)
        else str(value).lower()
    )


# Per algorithm: each hyper-parameter's default and valid range, and the grid that the modelling jobs search.
ALGORITHMS = {
    "KNN": Algorithm(
        None,
        parameters={
            "n_neighbors": NumericParam(11, 1),
            "weights": CategoricalParam(("uniform", "distance")),
            "metric": CategoricalParam(("euclidean", "manhattan", "chebyshev")),
        },
        grid={
            "n_neighbors": range(1, 50, 2),
            "weights": ("uniform", "distance"),
            "metric": ("euclidean", "manhattan"),
        },
    ),
    "MARS": Algorithm(
        MarsLearner,
        parameters={
            "max_degree": NumericParam(1, 1),
            "allow_linear": CategoricalParam((True, False)),
            "penalty": NumericParam(DEFAULT_PENALTY, 0),
            "max_terms": NumericParam(math.inf, 1),
            "clip_inputs": CategoricalParam((False, True)),
        },
        grid={
            "max_degree": (1, 2, 3),
            "allow_linear": (False, True),
            "penalty": (3.0, 3.67, 4.33, 5.0, 5.67, 6.33, 7.0),
        },
    ),
    "RF": Algorithm(
        RandomForestLearner,
        parameters={
            "n_estimators": NumericParam(30, 1),
            "max_features": NumericParam(6, 1),
            "max_depth": NumericParam(9, 1),
            "min_samples_split": NumericParam(0.001, 0, 1),
            "min_samples_leaf": NumericParam(0.01, 0, 1),
        },
        grid={
            "n_estimators": (30, 33, 36, 39, 41, 44),
            "max_features": (1, 2),
            "max_depth": (5, 7, 9, 11, 13, 15),
            "min_samples_split": (0.001, 0.01, 0.1),
            "min_samples_leaf": (0.00001, 0.0001, 0.001, 0.01),
        },
    ),
    "SVM": Algorithm(
        SupportVectorLearner,
        parameters={
            "kernel": CategoricalParam(("rbf", "linear", "poly")),
            "C": NumericParam(10.0, _POSITIVE),
            "gamma": NumericParam(0.1, _POSITIVE),
            "epsilon": NumericParam(0.01, 0),
            "tolerance": NumericParam(1e-5, _POSITIVE),
            "max_steps": NumericParam(500, 1),
            "clip_inputs": CategoricalParam((False, True)),
        },
        grid={
            "kernel": ("linear", "rbf", "poly"),
            "C": (0.1, 5.0, 10.0, 15.0, 20.0),
            "gamma": (0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4),
            "epsilon": (0.0001, 0.001, 0.01, 1.0),
        },
    ),
    "ANN": Algorithm(
        NeuralNetworkLearner,
        parameters={
            "n_hidden": NumericParam(2, 1),
            "n_neurons": NumericParam(83, 1),
            "learning_rate": NumericParam(0.003, _POSITIVE),
            "epochs": NumericParam(100, 1),
            "clip_inputs": CategoricalParam((False, True)),
        },
        grid={"n_hidden": (2,), "n_neurons": (83,), "learning_rate": (0.003,)},
    ),
}

# Additional hidden layer widths to search when the network's target is transformed.
NETWORK_WIDTHS = range(1, 84, 5)

# The algorithms compared in sweeps and used for submissions.
CLASSICAL_ALGORITHMS = ("KNN", "MARS", "RF", "SVM")
