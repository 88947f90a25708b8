"""Derive model features from blended weather data. Every feature depends only on its own row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from windrow.functions.wind import cyclical_encode, wind_direction, wind_speed
from windrow.operators.frames import derive

CYCLIC_PERIODS = {"hour": 24, "month": 12, "wdir": 360}


@dataclass(frozen=True)
class FeatureSet:
    """The features to derive in addition to wind speed and direction.

    Attributes:
        time: add hour of day and month.
        cyclic: replace direction, hour and month with their sine and cosine encodings.
        inverse_temperature: replace t with 1/t, which is proportional to air density.
        interactions: add products of speed with direction and temperature.
    """

    time: bool = True
    cyclic: bool = False
    inverse_temperature: bool = False
    interactions: bool = False

    @property
    def names(self) -> list[str]:
        """The model's input columns, in order."""
        replaced = {
            *(CYCLIC_PERIODS if self.cyclic else ()),
            *(["t"] if self.inverse_temperature else ()),
        }
        return [
            name for name in ("t", "clct", *self.derived_names) if name not in replaced
        ]

    @property
    def derived_names(self) -> list[str]:
        """All columns that `expand` adds."""
        return [name for layer in self._layers() for name in layer]

    def expand(self, weather_df: DataFrame) -> DataFrame:
        """Add the derived columns to a DataFrame with `valid_time`, `u`, `v` and `t`."""
        for layer in filter(None, self._layers()):
            weather_df = derive(weather_df, **layer)
        return weather_df

    def _layers(self) -> list[dict[str, str]]:
        """Return the feature expressions in three layers, each of which may depend on earlier ones."""
        base_features = {"wspeed": wind_speed(), "wdir": wind_direction()}
        if self.time:
            base_features |= {"hour": "hour(valid_time)", "month": "month(valid_time)"}
        encodings = {}
        for name, period in CYCLIC_PERIODS.items():
            if self.cyclic and name in base_features:
                encodings |= cyclical_encode(name, period)
        if self.inverse_temperature:
            encodings["inv_t"] = "try_divide(1D, t)"
        return [base_features, encodings, self._products() if self.interactions else {}]

    def _products(self) -> dict[str, str]:
        directions = (
            {"wdirsin": "wdir_sin", "wdircos": "wdir_cos"}
            if self.cyclic
            else {"wdir": "wdir"}
        )
        temperatures = (
            {"t": "t", "invt": "inv_t"} if self.inverse_temperature else {"t": "t"}
        )
        direction_terms = {
            f"wspeed_{label}": f"wspeed * {column}"
            for label, column in directions.items()
        }
        temperature_terms = {
            f"{name}_{label}": f"{product} * {column}"
            for label, column in temperatures.items()
            for name, product in {"wspeed": "wspeed", **direction_terms}.items()
        }
        return (
            ({"wspeed_t": temperature_terms["wspeed_t"]} if self.cyclic else {})
            | direction_terms
            | temperature_terms
        )


BASIC_FEATURES = FeatureSet()
CYCLIC_FEATURES = FeatureSet(cyclic=True, interactions=True)


def features_ddl(names: Sequence[str]) -> str:
    """Return the DDL schema string for the given feature columns."""
    return ", ".join(
        f"{name} {'int' if name in ('hour', 'month') else 'double'}" for name in names
    )


def with_pairwise_products(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a product column `a_b` for each pair of distinct features, in list order."""
    return derive(
        df, **{f"{a}_{b}": f"double({a}) * {b}" for a, b in combinations(features, 2)}
    )
