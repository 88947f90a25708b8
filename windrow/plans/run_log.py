"""Log completed model fits as run records, following the schema of the `model_runs` input table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import time_literal
from windrow.models.algorithms import ALGORITHMS
from windrow.operators.experiments import METRICS
from windrow.operators.features import BASIC_FEATURES, CYCLIC_FEATURES
from windrow.operators.frames import derive
from windrow.plans.workspace import Run

_FEATURE_SET_NAMES = {
    tuple(BASIC_FEATURES.names): "basic",
    tuple(CYCLIC_FEATURES.names): "cyclic",
}
_OPTIONAL_COLUMN_TYPES = {
    "split_date": "timestamp_ntz",
    "n_test": "bigint",
} | dict.fromkeys([*METRICS, "baseline_mae"], "double")


def get_feature_set_name(features: Sequence[str]) -> str:
    """Return 'basic' or 'cyclic' for the standard feature sets, otherwise the comma-separated feature names."""
    return _FEATURE_SET_NAMES.get(tuple(features), ",".join(features))


def with_run_ids(run: Run, results_df: DataFrame, job: str) -> DataFrame:
    """Add `job` and `run_id`. IDs are deterministic within a stage chain, so a retried stage isn't logged twice."""
    key_columns_sql = ", ".join(
        name
        for name in ("wf", "alg", "k_best", "split_date")
        if name in results_df.columns
    )
    run_id_expr = f"shiftrightunsigned(xxhash64('{run.chain or uuid.uuid4()}', '{job}', {key_columns_sql}), 1)"
    return derive(results_df, job=f"'{job}'", run_id=run_id_expr)


def with_options(run: Run, df: DataFrame, column: str = "options") -> DataFrame:
    """Add a string column with the run options that apply to each row's `alg`."""
    options_by_alg = F.create_map(
        *(
            F.lit(text)
            for alg in ALGORITHMS
            for text in (alg, run.options.describe(alg))
        )
    )
    return df.withColumn(column, options_by_alg[F.col("alg")])


def log_runs(
    run: Run, results_df: DataFrame, features: Sequence[str], started_at: datetime
) -> None:
    """Append one record to the run log for each row of `results_df`.

    `results_df` is a model summary passed through `with_run_ids` and joined with any available scores.
    """
    missing_columns = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in _OPTIONAL_COLUMN_TYPES.items()
        if name not in results_df.columns
    }
    records_df = derive(
        derive(with_options(run, results_df), **missing_columns),
        feature_set=f"'{get_feature_set_name(features)}'",
        started_at=time_literal(started_at.replace(tzinfo=None)),
        run_status="'FINISHED'",
        selected_features="features",
        params="transform(map_entries(str_to_map(params, ';', '=')), e -> struct(e.key AS param, e.value AS setting))",
        scores=f"struct({', '.join(METRICS)})",
        error_text="string(NULL)",
    )
    log = run.workspace.runs
    log.append(
        records_df.join(log.read(), "run_id", "left_anti") if run.chain else records_df
    )


def compact(run: Run) -> None:
    """Compact the run log into one snapshot, so reads only need to list a single directory."""
    run.workspace.runs.snapshot()
