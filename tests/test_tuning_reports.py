"""Tests for the tuning and backtest reports: row completeness, and metrics consistent with the underlying rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import load_complete_hours, to_pandas
from tests.compare import run_sql
from windrow.plans.backtest import compute_backtest_scores
from windrow.plans.workflow import start
from windrow.queries.inputs_sql import TARGETS, raw_weather_subquery


def test_backtest_scores_exported_csv_without_modifying_submission(
    spark, odd_dir, tmp_path
):
    split_date = "2018-12-15 01:00:00"
    run = start(
        spark,
        "backtest_submission",
        odd_dir,
        str(tmp_path),
        overrides={"split_date": split_date},
    )
    scores = to_pandas(compute_backtest_scores(run)).set_index(["scope", "wf"])
    assert [path.name for path in tmp_path.iterdir()] == ["backtest"]
    holdout_clause = f"FROM {raw_weather_subquery('nwp_train')} LEFT JOIN targets USING (id) WHERE valid_time > '{split_date}'"
    holdout = run_sql(
        f"WITH {TARGETS} SELECT id, wf, production {holdout_clause}", odd_dir
    ).to_pandas()
    exported = pd.concat(
        map(pd.read_csv, tmp_path.glob("backtest/submission/csv/*/*.csv"))
    )
    holdout = holdout.merge(exported, how="left", left_on="id", right_on="ID")
    groups = {
        ("fleet", ""): holdout,
        **{("farm", wf): rows for wf, rows in holdout.groupby("wf")},
    }
    assert set(scores.index) == set(groups)
    for key, rows in groups.items():
        scored = rows.dropna()
        energy = scored.production.sum()
        cape = (
            100 * (scored.Production - scored.production).abs().sum() / energy
            if energy
            else np.nan
        )
        expected = [len(rows), rows.Production.count(), len(scored), energy, cape]
        assert list(scores.loc[key])[:5] == pytest.approx(expected, nan_ok=True)
    assert scores.cape["farm", "WF1"] < 0.9 * scores.baseline_cape["farm", "WF1"]

    backtest_workspace = run.workspace.for_backtest()
    assert set(to_pandas(backtest_workspace.unforecast.read()).id) == set(
        holdout.id[holdout.Production.isna()]
    )
    logged_runs = backtest_workspace.runs.read().collect()
    saved_models = backtest_workspace.submission.models.load().summary().collect()
    assert {(row.wf, row.alg) for row in logged_runs} == {
        (row.wf, row.alg) for row in saved_models
    }
    assert {row.wf for row in saved_models} >= set(
        holdout.wf[holdout.Production.notna()]
    )
    assert [0.3 < row.scores.r2 < 1 for row in logged_runs if row.wf == "WF1"] == [True]
