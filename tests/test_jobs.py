"""End-to-end job tests covering options, persisted output, reruns and restarts."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from tests.brute_force import (
    FEATURES,
    load_complete_hours,
    mutual_information,
    to_pandas,
    load_trainable_farms,
)
from tests.compare import assert_same_rows, get_data_file_mtimes, run_sql
from windrow.__main__ import main
from windrow.plans import sweeps
from windrow.plans.modelling import tune_and_forecast
from windrow.plans.options import Options
from windrow.plans.submission import choose_models
from windrow.plans.workflow import (
    STAGES,
    get_finished_stages,
    run_job,
    run_stages,
    build_stage_report,
    start,
)
from windrow.plans.workspace import Run, Workspace
from windrow.queries import inputs
from windrow.queries.inputs_sql import HOURS, raw_weather_subquery
from windrow.queries.preparation_sql import (
    PREPARE_PRIMARY_DATA,
    PREPARE_SUBMISSION_DATA,
)
from windrow.runtime import BLOCK_ROWS_KEY


def create_run(spark, data_dir: str, folder: Path, **options) -> Run:
    return Run(spark, data_dir, Workspace(spark, str(folder)), Options(**options))


def get_malformed_time_rows(table: str, data_dir: str) -> pa.Table:
    malformed_ids_sql = (
        f"SELECT id FROM {raw_weather_subquery(table)} WHERE valid_time IS NULL"
    )
    return run_sql(
        f"SELECT id, wf, time_text FROM {table} WHERE id IN ({malformed_ids_sql})",
        data_dir,
    )


def test_options_are_parsed_to_typed_values():
    raw_options = {
        "cyclic": "False",
        "k_best": "3",
        "split_date": "2019-01-08 23:00:00",
        "RF.max_depth": "3,4",
    }
    options = Options.parse(raw_options)
    assert (options.cyclic, options.k_best, options.split_date) == (
        False,
        3,
        datetime(2019, 1, 8, 23),
    )
    assert options.grid("RF")["max_depth"] == [3, 4] and len(options.grid("RF")) == 5


@pytest.mark.parametrize(
    "setting",
    [
        "split_date=08/01/2019",
        "cyclic=maybe",
        "k_best=0",
        "colour=red",
        "RF.max_depth=deep",
        "alg=knn",
    ],
)
def test_invalid_options_are_rejected_before_any_write(
    spark, odd_dir, tmp_path, setting
):
    with pytest.raises(ValueError):
        start(
            spark,
            "prepare_primary_data",
            odd_dir,
            str(tmp_path),
            overrides=dict([setting.split("=")]),
        )
    with pytest.raises(SystemExit):
        main(
            [
                "prepare_primary_data",
                "--data",
                odd_dir,
                "--workspace",
                str(tmp_path),
                "--set",
                setting,
            ]
        )
    assert not list(tmp_path.iterdir())


def test_rerunning_one_farm_overwrites_only_its_partitions(spark, odd_dir, tmp_path):
    track = start(
        spark, "prepare_primary_data", odd_dir, str(tmp_path)
    ).workspace.evaluation
    assert_same_rows(
        track.quarantine.read().drop("source"),
        get_malformed_time_rows("nwp_train", odd_dir),
    )
    inliers_df = track.power_curve.read().where(
        "NOT (is_top OR is_bottom OR is_sparse)"
    )
    assert_same_rows(
        inliers_df.select("id"),
        track.prepared_hours().where("split = 'train'").select("id"),
    )
    header, first_row = (
        next(tmp_path.glob("*/primary/features/farm=WF1/split=test/*.csv"))
        .read_text()
        .splitlines()[:2]
    )
    assert header == "id,wf,valid_time,u,v,t,clct" and datetime.strptime(
        first_row.split(",")[2], "%d/%m/%Y %H:%M"
    )

    mtimes_before = get_data_file_mtimes(tmp_path)
    base_args = [
        "prepare_primary_data",
        "--data",
        odd_dir,
        "--workspace",
        str(tmp_path),
    ]
    main(
        [
            *base_args,
            "--farm",
            "WF1",
            "--set",
            "split_date=2030-01-01 00:00:00",
            "--set",
            "outlier_removal=by_speed",
        ]
    )
    changed = set(mtimes_before.items()) ^ set(get_data_file_mtimes(tmp_path).items())
    assert changed and all("farm=WF1" in path.parts for path, _ in changed)
    assert {row.split for row in track.prepared_hours("WF1").collect()} == {"train"}


def test_modelling_persists_diagnostics_and_does_not_leak_test_targets(
    spark, odd_dir, tmp_path
):
    options = {"hours_from": "archive", "search_k_best": True, "transform_target": True}
    run = run_job(
        create_run(spark, odd_dir, tmp_path / "workspace", diagnostics=True, **options),
        "model_mars",
    )
    output = run.workspace.model_output("MARS")
    farms = load_trainable_farms(odd_dir)
    scores = to_pandas(output.fold_scores.read())
    assert len(scores) == len(farms) * 2 * 42 * 6
    mean_cape = (
        scores[scores.wf == "WF1"]
        .groupby(["candidate", "k_best", "candidate_params"])
        .cape.mean()
        .round(9)
    )
    best_models = run.workspace.evaluation.models.load("WF1").summary().collect()
    assert [(model.k_best, model.params) for model in best_models] == [
        mean_cape.idxmin()[1:]
    ]
    n_test = load_complete_hours(odd_dir, "test").wf.isin(farms).sum()
    assert dict(output.residuals.read().groupBy("split").count().collect()) == {
        "train": sum(map(len, farms.values())),
        "test": n_test,
    }
    assert (
        output.validation_curve.read("WF1").count(),
        output.learning_curve.read("WF1").count(),
    ) == (17, 10)
    logged_runs_df = run.workspace.runs.read().select("wf", "run_id")
    for report in (
        output.residuals,
        output.error_lines,
        output.fold_errors,
        output.validation_curve,
    ):
        assert_same_rows(
            report.read().select("wf", "run_id").distinct(), logged_runs_df
        )
    baseline_predictions = (
        output.predictions.read().drop("production", "run_id").toArrow()
    )

    hours = pd.read_parquet(f"{odd_dir}/farm_hours.parquet")
    hours.loc[hours.valid_time > "2018-12-14 23:00", "production"] += 3
    hours.iloc[::-1].to_parquet(tmp_path / "farm_hours.parquet")
    run_job(
        create_run(spark, str(tmp_path), tmp_path / "workspace", **options),
        "model_mars",
    )
    assert_same_rows(
        output.predictions.read().drop("production", "run_id"), baseline_predictions
    )
    assert run.workspace.evaluation.models.load().setups.count() == len(farms)
    assert run.workspace.runs.read().select("run_id").distinct().count() == 2 * len(
        farms
    )


def test_rerun_removes_stale_models_of_untrainable_farms(spark, odd_dir, tmp_path):
    grids = {"KNN": {"n_neighbors": [3]}, "MARS": {"max_terms": [3]}}
    run = create_run(spark, odd_dir, tmp_path, hours_from="archive", grids=grids)
    n_farms = len(load_trainable_farms(odd_dir))
    early_split_run = run.with_options(split_date=datetime(2000, 1, 1))
    store = run.workspace.evaluation.models

    def count_models_by_alg() -> dict[str, int]:
        return dict(store.load().setups.groupBy("alg").count().collect())

    tune_and_forecast(run, ["KNN", "MARS"])
    run_job(early_split_run.with_options(farm="WF1"), "model_knn")
    assert count_models_by_alg() == {"KNN": n_farms - 1, "MARS": n_farms}
    run_job(early_split_run, "model_knn")
    assert count_models_by_alg() == {"MARS": n_farms} and store.load().memory.isEmpty()


def test_tuned_forecasts_are_independent_of_block_size(
    spark, odd_dir, tmp_path, configure
):
    grids = {
        "KNN": {"n_neighbors": [3, 9]},
        "MARS": {"max_degree": [1], "max_terms": [3, 5]},
        "RF": {"n_estimators": [5], "max_depth": [2, 3], "min_samples_leaf": [0.01]},
        "SVM": {
            "kernel": ["linear"],
            "C": [0.001, 1.0],
            "gamma": [0.1],
            "epsilon": [0.01],
            "tolerance": [0.05],
        },
        "ANN": {"epochs": [1, 2]},
    }

    def run_forecasts(workspace_name: str) -> dict:
        run = create_run(
            spark,
            odd_dir,
            tmp_path / workspace_name,
            hours_from="archive",
            n_folds=2,
            k_best=4,
            grids=grids,
        )
        tune_and_forecast(run, list(grids))
        return {
            alg: run.workspace.model_output(alg).predictions.read().drop("run_id")
            for alg in grids
        }

    baseline = run_forecasts("whole")
    workspace = Workspace(spark, str(tmp_path / "whole"))
    farms = load_trainable_farms(odd_dir, 3)
    fold_scores = to_pandas(workspace.model_output("ANN").fold_scores.read())
    assert len(fold_scores) == len(farms) * 2 * 2 and fold_scores[
        fold_scores.wf == "WF1"
    ].notna().all(axis=None)
    test_df = inputs.complete_hours(spark, odd_dir).where("split = 'test'")
    reloaded_predictions = workspace.evaluation.models.load(alg="ANN").predict(
        test_df, FEATURES
    )
    assert_same_rows(
        reloaded_predictions.select("id", "prediction"),
        baseline["ANN"].select("id", "prediction"),
    )

    configure(BLOCK_ROWS_KEY, 100)
    for alg, multi_block_df in run_forecasts("in_blocks").items():
        assert_same_rows(
            multi_block_df, baseline[alg], tolerance=1e-5 if alg == "ANN" else 1e-9
        )


def test_feature_job_persists_feature_sets_names_and_ranking(spark, odd_dir, tmp_path):
    run = create_run(spark, odd_dir, tmp_path)
    with pytest.raises(ValueError, match="run the feature job"):
        run_job(run, "model_knn")
    track = run_job(
        run.with_options(hours_from="archive"), "build_features"
    ).workspace.evaluation
    assert track.stored_features(run.options) == FEATURES
    with pytest.raises(ValueError, match="run the feature job"):
        track.stored_features(Options(farm="absent"))
    expanded_df = track.expanded(run.options.feature_set.derived_names).read()
    assert_same_rows(
        expanded_df,
        run_sql(
            f"WITH {HOURS} SELECT {', '.join(expanded_df.columns)} FROM hours", odd_dir
        ),
    )

    train = load_trainable_farms(odd_dir)["WF1"]
    ranking = to_pandas(track.feature_ranking.read("WF1")).sort_values("rank")
    expected = [
        mutual_information(*train[[name, "production"]].to_numpy(float).T)
        for name in ranking.feature
    ]
    assert (
        list(ranking.score) == pytest.approx(expected, abs=0.1)
        and ranking.score.is_monotonic_decreasing
    )
    assert (
        sorted(ranking.feature) == sorted(FEATURES)
        and ranking.feature.iloc[0] == "wspeed"
    )


def test_restarted_sweep_skips_completed_runs(spark, small_dir, tmp_path):
    run = create_run(spark, small_dir, tmp_path, hours_from="archive")
    sweeps.sweep_feature_counts(run.with_options(k_best=1), ["KNN"])
    partial_mtimes = get_data_file_mtimes(tmp_path)
    sweeps.sweep_feature_counts(run, ["KNN", "MARS"])
    complete_mtimes = get_data_file_mtimes(tmp_path)
    sweeps.sweep_feature_counts(run, ["KNN", "MARS"])
    assert (
        partial_mtimes.items() < complete_mtimes.items()
        and get_data_file_mtimes(tmp_path) == complete_mtimes
    )
    runs = to_pandas(sweeps.load_sweep_results(run, sweeps.FEATURE_COUNT_SWEEP))
    assert (
        not runs.duplicated(["wf", "alg", "k_best"]).any()
        and len(runs) == 4 * runs.wf.nunique()
    )

    best = (
        runs.dropna(subset="cape").sort_values(["cape", "run_id"]).drop_duplicates("wf")
    )
    selected = choose_models(run.with_options(model_choice="best_logged")).collect()
    assert {(row.wf, row.alg, row.k_best) for row in selected} == set(
        zip(best.wf, best.alg, best.k_best)
    )

    new_grid_run = run.with_options(grids={"KNN": {"n_neighbors": [2]}})
    sweeps.sweep_feature_counts(new_grid_run, ["KNN", "MARS"])
    new_results = to_pandas(
        sweeps.load_sweep_results(new_grid_run, sweeps.FEATURE_COUNT_SWEEP)
    )
    assert len(new_results) == len(runs) and new_results.run_id.isin(
        runs.run_id
    ).equals(new_results.alg == "MARS")
    assert sweeps.load_sweep_results(
        run.with_options(transform_target=True), sweeps.FEATURE_COUNT_SWEEP
    ).isEmpty()


def test_single_valued_hyperparameter_overrides_logged_value(spark, odd_dir, tmp_path):
    for grids, expected_clip in (
        ({}, "false"),
        ({"MARS": {"clip_inputs": [True]}}, "true"),
    ):
        selected = (
            choose_models(create_run(spark, odd_dir, tmp_path, grids=grids))
            .where("alg = 'MARS'")
            .collect()
        )
        assert selected and all(
            f"clip_inputs={expected_clip}" in row.params for row in selected
        )


def test_stages_resume_after_interruption(spark, odd_dir, tmp_path):
    run = create_run(spark, odd_dir, tmp_path)
    run_stages(run, stop_after=STAGES[2])
    partial_mtimes = get_data_file_mtimes(tmp_path)
    partial_output_dir = tmp_path / "evaluation/model_output/KNN/predictions/farm=WF1"
    partial_output_dir.mkdir(parents=True)
    # Simulate a truncated file left by a stage that was interrupted mid-write.
    (partial_output_dir / "part-0.parquet").write_bytes(b"PAR1")
    run = run_stages(run)
    assert partial_mtimes.items() < get_data_file_mtimes(tmp_path).items()

    primary, submission = (
        run_sql(sql, odd_dir).to_pandas()
        for sql in (PREPARE_PRIMARY_DATA, PREPARE_SUBMISSION_DATA)
    )
    non_null = primary.dropna()
    modelled = non_null[
        (non_null.split == "test")
        & (non_null.split.eq("train").groupby(non_null.wf).transform("sum") >= 7)
    ]
    long_export = run_sql(
        f"SELECT wf FROM {raw_weather_subquery('nwp_train')}, range(36) WHERE valid_time IS NOT NULL",
        odd_dir,
    ).to_pandas()
    expected_outputs = [
        primary,
        primary,
        long_export,
        modelled,
        modelled,
        submission,
        submission,
        submission.query("split == 'test'"),
    ]
    assert set(build_stage_report(run).collect()) == {
        (stage, wf, n_rows, 1 if stage in STAGES[:3] else 2)
        for stage, rows in zip(STAGES, expected_outputs)
        for wf, n_rows in rows.wf.value_counts().items()
    }
    assert get_finished_stages(run.with_options(k_best=3)) == {}
    assert_same_rows(
        run.workspace.unexplored.read(), get_malformed_time_rows("nwp_train", odd_dir)
    )
    for table in ("nwp_train", "nwp_test"):
        quarantined_df = run.workspace.submission.quarantine.read().where(
            f"source = '{table}'"
        )
        assert_same_rows(
            quarantined_df.drop("source"), get_malformed_time_rows(table, odd_dir)
        )

    def read_submission() -> pd.DataFrame:
        return pd.concat(
            map(pd.read_csv, tmp_path.glob("submission/csv/*/*.csv"))
        ).sort_values("ID", ignore_index=True)

    first_submission = read_submission()
    assert first_submission.dtypes.to_dict() == {"ID": "int64", "Production": "float64"}
    assert sorted(
        [*first_submission.ID, *to_pandas(run.workspace.unforecast.read()).id]
    ) == sorted(expected_outputs[-1].id)
    n_logged_runs = run.workspace.runs.read().count()
    (tmp_path / f"stages/load={run.workspace.stages.loads()[-1]}/_SUCCESS").unlink()
    assert (
        get_finished_stages(run_stages(run))[STAGES[-1]] == 3
        and run.workspace.runs.read().count() == n_logged_runs
    )
    run_job(run.with_options(farm="WF1"), "predict_submission")
    pd.testing.assert_frame_equal(read_submission(), first_submission)


def test_long_export_is_gzipped_csv_with_header(spark, small_dir, tmp_path):
    exported_df = run_job(
        create_run(spark, small_dir, tmp_path), "eda_long_export"
    ).workspace.forecast_runs.read()
    csv_rows = pd.concat(
        map(pd.read_csv, tmp_path.glob("exploration/runs/farm=*/*.csv.gz"))
    )
    assert (
        list(csv_rows) == exported_df.columns
        and len(csv_rows) == exported_df.count() == 36 * csv_rows.id.nunique()
    )
    assert pd.to_datetime(csv_rows.valid_time, format="%d/%m/%Y %H:%M").notna().all()
