"""Typed job configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import datetime

from windrow.models.algorithms import ALGORITHMS, NETWORK_WIDTHS, Grid, format_candidate
from windrow.operators.experiments import METRICS
from windrow.operators.features import FeatureSet
from windrow.operators.splits import DEFAULT_SPLIT_DATE, N_FOLDS
from windrow.sources.forecast_columns import WEATHER_MODELS

SPLIT_DATE_FORMAT = "%Y-%m-%d %H:%M:%S"

_CHOICES = {
    "hours_from": ("prepared", "archive"),
    "outlier_removal": ("by_row", "by_speed"),
    "refit_metric": METRICS,
    "model_choice": ("configured", "tuned", "best_logged"),
    "alg": tuple(ALGORITHMS),
}


@dataclass(frozen=True)
class Options:
    """Job options, validated on construction so that invalid values fail before any output is written.

    Attributes:
        farm: process only this farm, leaving the other farms' output untouched.
        split_date: the last training hour. If unset, stored datasets keep their split and others hold out a month.
        hours_from: the input for features and models: the 'prepared' export or the 'archive' table `farm_hours`.
        outlier_removal: drop every flagged hour ('by_row'), or keep those whose wind speed also occurs in an
            unflagged hour ('by_speed').
        time_features, cyclic, inverse_temperature, interactions: see `FeatureSet`.
        k_best: the number of features to select for each model.
        search_k_best: also try every smaller number of features.
        transform_target: fit on transformed production.
        n_folds: the number of expanding-window cross-validation folds.
        refit_metric: the metric used to select the best candidate.
        diagnostics: also write fold errors, validation curves and learning curves for the best models.
        model_choice: for a submission, use each farm's 'configured' algorithm, its 'tuned' model of `alg`,
            or the configuration of its 'best_logged' run in this workspace.
        alg: the algorithm to use when `model_choice` is 'tuned'.
        report_name, weather_models: the name of the weather report and the models it covers, e.g. `1,3`.
        grids: per-algorithm overrides of the default hyperparameter grid, e.g. `RF.max_depth=5,9` on the command line.
    """

    farm: str | None = None
    split_date: datetime | None = None
    hours_from: str = "prepared"
    outlier_removal: str = "by_row"
    time_features: bool = True
    cyclic: bool = False
    inverse_temperature: bool = False
    interactions: bool = False
    k_best: int = 2
    search_k_best: bool = False
    transform_target: bool = False
    n_folds: int = N_FOLDS
    refit_metric: str = "cape"
    diagnostics: bool = False
    model_choice: str = "configured"
    alg: str = "KNN"
    report_name: str = "weather"
    weather_models: str = ",".join(WEATHER_MODELS)
    grids: Mapping[str, Grid] = field(default_factory=dict)

    def __post_init__(self):
        for name, allowed in _CHOICES.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {', '.join(allowed)}, not {getattr(self, name)!r}"
                )
        if not isinstance(self.split_date, datetime | None):
            raise ValueError(f"split_date must be a datetime, not {self.split_date!r}")
        if self.k_best < 1 or self.n_folds < 2:
            raise ValueError("k_best must be at least 1 and n_folds at least 2")
        for alg, grid in self.grids.items():
            ALGORITHMS[alg].candidates(grid)

    @classmethod
    def parse(cls, overrides: Mapping[str, str]) -> Options:
        """Options from text, as on a command line. A name like `RF.max_depth` takes a comma-separated list."""
        defaults = {
            option.name: option.default
            for option in fields(cls)
            if option.name != "grids"
        }
        values: dict[str, object] = {}
        grids: dict[str, dict] = {}
        for name, text in overrides.items():
            alg, _, parameter = name.partition(".")
            if name in defaults:
                values[name] = _parse_value(name, text, defaults[name])
            elif alg in ALGORITHMS and parameter in ALGORITHMS[alg].parameters:
                grid_values = [
                    ALGORITHMS[alg].parameters[parameter].parse(item)
                    for item in text.split(",")
                ]
                if None in grid_values:
                    raise ValueError(f"{name} can't take the values {text!r}")
                grids.setdefault(alg, {})[parameter] = grid_values
            else:
                raise ValueError(
                    f"unknown option {name!r}; choose from {', '.join(defaults)}"
                )
        return cls(**values, grids=grids)

    @property
    def last_train_hour(self) -> datetime:
        """The split date for rows that have no split yet."""
        return self.split_date or DEFAULT_SPLIT_DATE

    @property
    def feature_set(self) -> FeatureSet:
        """The features to derive."""
        return FeatureSet(
            self.time_features, self.cyclic, self.inverse_temperature, self.interactions
        )

    @property
    def feature_counts(self) -> range:
        """The feature counts to search over."""
        return range(1 if self.search_k_best else self.k_best, self.k_best + 1)

    def grid(self, alg: str) -> Grid:
        """Return the hyperparameter grid for `alg`. An ANN with a transformed target also searches layer widths."""
        widths = (
            {"n_neurons": NETWORK_WIDTHS}
            if alg == "ANN" and self.transform_target
            else {}
        )
        return {**ALGORITHMS[alg].grid, **widths, **self.grids.get(alg, {})}

    def describe(self, alg: str) -> str:
        """Format the options needed to reproduce a run of `alg`, excluding the split date and features."""
        names = (
            "hours_from",
            "outlier_removal",
            "transform_target",
            "n_folds",
            "refit_metric",
        )
        grid = {
            name: ",".join(map(str, values)) for name, values in self.grid(alg).items()
        }
        return format_candidate({name: getattr(self, name) for name in names} | grid)


def _parse_value(name: str, text: str, default: object) -> object:
    try:
        if name == "split_date":
            return datetime.strptime(text, SPLIT_DATE_FORMAT)
        if isinstance(default, bool):
            return {"true": True, "false": False}[text.lower()]
        return int(text) if isinstance(default, int) else text
    except (KeyError, ValueError):
        expected = (
            "a time like 2018-12-14 23:00:00"
            if name == "split_date"
            else f"of type {type(default).__name__}"
        )
        raise ValueError(f"{name} must be {expected}, not {text!r}") from None
