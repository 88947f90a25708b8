"""Build a data profiling report for each weather model, with data quality warnings per variable."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.values import string_array_literal
from windrow.operators.association import phik
from windrow.operators.concordance import kendall_tau
from windrow.operators.frames import (
    derive,
    explode_variants,
    repartition_if_small,
    aggregate_by,
)
from windrow.operators.frequent_values import notable_values
from windrow.operators.profiling import (
    compute_correlations,
    fill_missing_keys,
    histograms,
    list_variable_pairs,
    profile,
)
from windrow.operators.shared_gaps import compute_pairwise_missingness
from windrow.operators.weather import RUN_LABELS, get_measure_names, build_observations
from windrow.plans.workspace import Run
from windrow.runtime import run_concurrently, materialise, scratch_scope
from windrow.sources.forecast_columns import WEATHER_MODELS
from windrow.sources.stores import replace_table
from windrow.sources.tables import read_targets

logger = logging.getLogger(__name__)

ASSOCIATION_MEASURES = ("pearson", "spearman", "kendall_tau", "phik")

# The SQL predicate that triggers each warning for a variable.
WARNING_CONDITIONS = {
    "constant": "n_distinct = 1",
    "high_cardinality": f"array_contains({string_array_literal(RUN_LABELS)}, variable) AND n_distinct > 50",
    "high_correlation": f"greatest({', '.join(f'max_{name}' for name in ASSOCIATION_MEASURES)}) >= 0.9D",
    "missing": "100 * n_missing > n_rows",
    "skewed": "abs(skewness) > 20",
    "zeros": "100 * n_zeros > n_rows",
}

_VARIABLE = ["nwp", "variable"]
_PAIR = ["nwp", "var_a", "var_b"]


class WeatherReports:
    """Profiling reports stored under `folder/name`, with one subdirectory per weather model and one table per section.

    The sections are `statistics`, `histograms` and `notable_values` for numeric variables, `value_counts` for
    categorical variables, `associations`, `missing_together`, and `overview`, which is written last.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark, self.path = spark, f"{folder}/{name}"

    def write(
        self,
        raw_df: DataFrame,
        targets_df: DataFrame,
        models: Sequence[str] = tuple(WEATHER_MODELS),
    ) -> list[str]:
        """Overwrite the reports for `models` and return the models that succeeded.

        A failed report is logged as a warning and does not stop the others. Raises `RuntimeError` only if all fail.
        """

        def try_write_report(nwp: str) -> bool:
            try:
                with scratch_scope(self.spark):
                    self._write_model(
                        nwp, materialise(build_observations(raw_df, targets_df, [nwp]))
                    )
            except Exception:
                logger.warning(
                    "the report on weather model %s failed", nwp, exc_info=True
                )
                return False
            return True

        models = list(dict.fromkeys(models))
        outcomes = run_concurrently(
            self.spark, *(partial(try_write_report, nwp) for nwp in models)
        )
        if not any(outcomes):
            raise RuntimeError(
                f"no report on the weather models {models} could be written; the log says why"
            )
        return [nwp for nwp, succeeded in zip(models, outcomes) if succeeded]

    def read(
        self, section: str, models: Sequence[str] = tuple(WEATHER_MODELS)
    ) -> DataFrame:
        """Read one section of the stored reports for `models`."""
        return self.spark.read.parquet(*(self._folder(nwp, section) for nwp in models))

    def _write_model(self, nwp: str, df: DataFrame) -> None:
        """Write the report for one weather model.

        Sections are materialised before any is overwritten, so a failure computing them leaves the old report intact.
        """
        numeric_columns = get_measure_names(nwp)
        numeric_counts_df = materialise(
            aggregate_by(
                _unpivot_variables(df, numeric_columns),
                [*_VARIABLE, "value"],
                n="count(*)",
            )
        )
        label_counts_df = _unpivot_variables(
            aggregate_by(df, ["nwp", *RUN_LABELS], n="count(*)"), RUN_LABELS, "n"
        )
        plans = {
            "statistics": lambda: profile(numeric_counts_df, _VARIABLE, weight="n"),
            "histograms": lambda: histograms(numeric_counts_df, _VARIABLE, weight="n"),
            "notable_values": lambda: notable_values(
                numeric_counts_df, _VARIABLE, weight="n"
            ),
            "value_counts": lambda: aggregate_by(
                label_counts_df, [*_VARIABLE, "value"], n_values="sum(n)"
            ),
            "associations": lambda: _compute_associations(df, nwp),
            "missing_together": lambda: compute_pairwise_missingness(
                df, [*numeric_columns, *RUN_LABELS], ["nwp"]
            ),
        }
        sections = dict(
            zip(
                plans,
                run_concurrently(
                    self.spark,
                    *(partial(_materialise_plan, plan) for plan in plans.values()),
                ),
            )
        )
        run_concurrently(
            self.spark,
            *(
                partial(replace_table, sections[name], self._folder(nwp, name))
                for name in sections
            ),
        )
        overview_df = _build_overview(
            sections["statistics"], sections["value_counts"], sections["associations"]
        )
        replace_table(overview_df, self._folder(nwp, "overview"))

    def _folder(self, nwp: str, section: str) -> str:
        return f"{self.path}/nwp{nwp}/{section}"


def report_on_weather_models(run: Run) -> None:
    """Write statistics, frequent values, associations, pairwise missingness and warnings for the `weather_models`."""
    reports = WeatherReports(
        run.spark, f"{run.workspace.root}/exploration/reports", run.options.report_name
    )
    raw_df = repartition_if_small(run.table("nwp_train"))
    targets_df = read_targets(run.spark, run.data_dir)
    reports.write(raw_df, targets_df, run.options.weather_models.split(","))


def _materialise_plan(plan: Callable[[], DataFrame]) -> DataFrame:
    return materialise(plan())


def _unpivot_variables(
    df: DataFrame, value_columns: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    return explode_variants(
        df,
        ["nwp", *passthrough_columns],
        ({"variable": f"'{name}'", "value": name} for name in value_columns),
    )


def _compute_associations(df: DataFrame, nwp: str) -> DataFrame:
    """Compute phi-k for every variable pair, plus Pearson, Spearman and Kendall correlations for numeric pairs."""
    numeric_columns = get_measure_names(nwp)
    association_dfs = run_concurrently(
        df.sparkSession,
        lambda: fill_missing_keys(
            list_variable_pairs(nwp, [*numeric_columns, *RUN_LABELS]),
            _PAIR,
            phik(df, ["nwp"], numeric_columns, RUN_LABELS),
        ),
        lambda: compute_correlations(
            df.select("nwp", *numeric_columns), ["nwp"], numeric_columns
        ).drop("n_pairs"),
        lambda: kendall_tau(df, ["nwp"], numeric_columns).drop("n_pairs"),
    )
    return reduce(lambda left, right: left.join(right, _PAIR, "left"), association_dfs)


def _build_overview(
    statistics_df: DataFrame, value_counts_df: DataFrame, associations_df: DataFrame
) -> DataFrame:
    categorical_df = aggregate_by(
        value_counts_df,
        _VARIABLE,
        n_rows="sum(n_values)",
        n_missing="sum(IF(value IS NULL, n_values, 0))",
        n_distinct="count(value)",
        n_zeros="0L",
        skewness="double(NULL)",
    )
    variables_df = (
        derive(statistics_df, n_rows="n_values + n_missing")
        .select(categorical_df.columns)
        .union(categorical_df)
    )
    exploded_df = derive(associations_df, variable="explode(array(var_a, var_b))")
    max_associations_df = aggregate_by(
        exploded_df,
        _VARIABLE,
        **{f"max_{name}": f"max(abs({name}))" for name in ASSOCIATION_MEASURES},
    )
    warnings_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in sorted(WARNING_CONDITIONS.items())
    )
    joined_df = variables_df.join(max_associations_df, _VARIABLE, "left")
    return derive(joined_df, warnings=f"array_compact(array({warnings_sql}))").drop(
        "skewness"
    )
