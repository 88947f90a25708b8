"""Test that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, get_data_file_mtimes, run_sql
from windrow.models.fleet import ModelStore, ServingModels
from windrow.operators.features import BASIC_FEATURES
from windrow.operators.frames import derive
from windrow.operators.outliers import ANY_OUTLIER_FLAG, PowerCurves
from windrow.operators.scoring import clamp_predictions, score, with_actuals
from windrow.operators.splits import DEFAULT_SPLIT_DATE, is_history
from windrow.operators.weather import (
    blend_models,
    fill_model_gaps,
    coalesce_latest_runs,
    filter_invalid_times,
    with_valid_time,
)
from windrow.queries.models import fit_configured_models
from windrow.queries.preparation_sql import PREPARE_SUBMISSION_DATA
from windrow.sources.forecast_columns import WEATHER_COLUMNS
from windrow.sources.keyed import FARM_BUCKET
from windrow.sources.tables import read_table, read_targets, nullify_non_finite
from windrow.streaming.forecasts import (
    RunningErrorsJob,
    SubmissionAppendJob,
    build_id_range_filter,
)
from windrow.streaming.hours import LiveForecastJob, OutlierAlertJob
from windrow.streaming.job import StreamJob
from windrow.streaming.weather import BlendedWeather, DailyCoverage, DayAheadWeather


def run_stream_with_restart(
    make_job: Callable, data_dir: str, base_dir: Path, before_restart=lambda: None
) -> StreamJob:
    """Stream most of the shuffled table, restart with a new job, then stream an empty file and three late rows."""
    job = make_job(str(base_dir / "job"))
    input_dir = base_dir / "inbox"
    input_dir.mkdir()
    table = pq.read_table(f"{data_dir}/{job.input_table}.parquet")
    pq.write_table(table[3:], input_dir / "first.parquet")
    job.catch_up(str(input_dir))
    before_restart()
    pq.write_table(table[:0], input_dir / "empty.parquet")
    pq.write_table(table[:3], input_dir / "late.parquet")
    job = make_job(str(base_dir / "job"))
    job.catch_up(str(input_dir), files_per_batch=1)
    return job


def make_commit_loss_hook(base_dir: Path) -> Callable[[], None]:
    """Return a hook that simulates a crash between writing output and committing the batch, forcing a replay."""

    def delete_commits() -> None:
        for path in base_dir.glob("job/progress/*/commits/*"):
            path.unlink()

    return delete_commits


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files so that any attempt to read them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"garbage")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def filter_paths_in_other_buckets(
    spark, farm: str, paths: Iterable[Path]
) -> list[Path]:
    (bucket,) = spark.sql(
        f"SELECT {FARM_BUCKET} FROM VALUES ('{farm}') AS farms(wf)"
    ).first()
    return [path for path in paths if f"bucket={bucket}" not in path.parts]


@pytest.mark.parametrize("kind", [BlendedWeather, RunningErrorsJob])
def test_single_farm_batch_prunes_other_buckets(spark, odd_dir, tmp_path, kind):
    extra_args = {RunningErrorsJob: [read_targets(spark, odd_dir)]}
    job = kind(spark, f"{tmp_path}/job", *extra_args.get(kind, []))
    input_dir = tmp_path / "inbox"
    table = pq.read_table(f"{odd_dir}/{job.input_table}.parquet")
    in_farm = pc.field("wf") == "WF1"
    is_late = in_farm & pc.field("id").isin(
        table.filter(in_farm)["id"].to_pylist()[::3]
    )
    input_dir.mkdir()
    pq.write_table(table.filter(~is_late), input_dir / "first.parquet")
    job.catch_up(str(input_dir))
    initial_rows = set(job.result().collect())
    pq.write_table(table.filter(is_late), input_dir / "late.parquet")
    with unreadable(
        filter_paths_in_other_buckets(
            spark, "WF1", tmp_path.glob("**/bucket=*/**/part-*")
        )
    ):
        job.catch_up(str(input_dir))
    assert {row.wf for row in initial_rows ^ set(job.result().collect())} == {"WF1"}


def test_single_farm_forecast_skips_model_store_and_other_buckets(
    spark, odd_dir, tmp_path
):
    store = ModelStore(spark, f"{tmp_path}/models")
    store.save(fit_configured_models(spark, odd_dir))
    hours_df = BASIC_FEATURES.expand(
        read_table(spark, odd_dir, "farm_hours").filter("wf = 'WF1'")
    ).dropna(subset=BASIC_FEATURES.names)
    expected = store.load().predict(hours_df, BASIC_FEATURES.names).toArrow()
    serving_models = ServingModels(store.load())
    farm_models = serving_models.for_farms_of(hours_df)
    serving_files = [
        Path(urlparse(file).path)
        for df in (farm_models.setups, farm_models.memory)
        for file in df.inputFiles()
    ]
    other_bucket_files = filter_paths_in_other_buckets(
        spark, "WF1", (path for path in serving_files if path.parent.match("bucket=*"))
    )
    with unreadable(tmp_path.glob("models/**/part-*")), unreadable(other_bucket_files):
        assert_same_rows(
            serving_models.for_farms_of(hours_df).predict(
                hours_df, BASIC_FEATURES.names
            ),
            expected,
        )


def test_late_row_scans_months_only_up_to_nearest_complete_rows(spark, tmp_path):
    def ingest(
        file_name: str, is_complete_by_month: dict[int, bool], farm: str = "WF1"
    ) -> None:
        """Write and process one hourly row per month. Incomplete rows have nulls for the second weather model."""
        times = [f"15/{month:02}/2018 00:00" for month in is_complete_by_month]
        data = {
            "id": [100 * int(farm[2:]) + month for month in is_complete_by_month],
            "wf": [farm] * len(is_complete_by_month),
            "time_text": times,
        }
        for column in WEATHER_COLUMNS:
            values = [
                m * m if is_complete or "nwp2" not in column else None
                for m, is_complete in is_complete_by_month.items()
            ]
            data[column] = pa.array(values, "float64")
        pq.write_table(pa.table(data), input_dir / file_name)
        job.catch_up(str(input_dir))

    job = BlendedWeather(spark, f"{tmp_path}/job")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    ingest("first.parquet", {month: month < 9 for month in range(1, 12)})
    farm_buckets = (
        spark.range(1, 200)
        .selectExpr("'WF' || id AS wf")
        .selectExpr("wf", FARM_BUCKET)
        .collect()
    )
    same_bucket_farm = next(
        farm for farm, bucket in farm_buckets[1:] if bucket == farm_buckets[0][1]
    )
    with unreadable(tmp_path.glob("job/**/period=20180[1-7]/part-*")):
        ingest("late.parquet", {12: True})
        ingest("newcomer.parquet", {12: False}, same_bucket_farm)
    input_df = coalesce_latest_runs(
        with_valid_time(spark.read.parquet(str(input_dir))), day_ahead="true"
    )
    assert_same_rows(
        job.result(),
        blend_models(fill_model_gaps(input_df, ["wf"])).select(job.result().columns),
    )


def test_id_range_filter_excludes_gaps_between_distant_ids(spark):
    ids_df = spark.createDataFrame([(-(2**63),), (5,), (9,), (2**63 - 1,)], "id long")
    assert (
        ids_df.filter(build_id_range_filter(ids_df)).count() == 4
        and spark.range(100).filter(build_id_range_filter(ids_df)).count() == 5
    )


def test_day_ahead_weather_matches_batch(spark, odd_dir, tmp_path):
    job = run_stream_with_restart(partial(DayAheadWeather, spark), odd_dir, tmp_path)
    raw_df = read_table(spark, odd_dir, "nwp_test")
    assert_same_rows(
        job.result(), coalesce_latest_runs(with_valid_time(raw_df), day_ahead="true")
    )
    assert_same_rows(job.quarantined(), filter_invalid_times(raw_df))


def test_late_rows_update_only_neighbouring_hours(spark, odd_dir, tmp_path):
    job = run_stream_with_restart(
        partial(BlendedWeather, spark),
        odd_dir,
        tmp_path,
        make_commit_loss_hook(tmp_path),
    )
    batch_sql = f"SELECT * EXCLUDE (split, production) FROM ({PREPARE_SUBMISSION_DATA}) WHERE split = 'test'"
    assert_same_rows(job.result(), run_sql(batch_sql, odd_dir))
    assert (
        3
        < job.blended.read(load=0).subtract(job.result()).count()
        < job.result().count() / 2
    )


def test_daily_coverage_is_idempotent_on_batch_replay(spark, odd_dir, tmp_path):
    coverage_df = run_stream_with_restart(
        partial(DailyCoverage, spark),
        odd_dir,
        tmp_path,
        make_commit_loss_hook(tmp_path),
    ).result()
    hours_df = coalesce_latest_runs(
        with_valid_time(read_table(spark, odd_dir, "nwp_test"))
    )
    flagged_df = derive(
        hours_df,
        day="date(valid_time)",
        one="1",
        empty="int(coalesce(nwp2_u, nwp2_v) IS NULL)",
    )
    expected = (
        flagged_df.groupBy("wf", "day")
        .sum("one", "empty")
        .toDF("wf", "day", "n_rows", "n_empty")
    )
    assert_same_rows(
        coverage_df.filter("nwp = '2'").select(*expected.columns), expected
    )
    assert coverage_df.count() == 4 * expected.count()


def test_outlier_alerts_are_idempotent_on_batch_replay(spark, odd_dir, tmp_path):
    hours_df = read_table(spark, odd_dir, "farm_hours")
    curves = PowerCurves(
        hours_df.filter(is_history()), read_table(spark, odd_dir, "farm_settings")
    )
    make_job = partial(
        OutlierAlertJob, spark, curves=curves, history_until=DEFAULT_SPLIT_DATE
    )
    job = run_stream_with_restart(
        make_job, odd_dir, tmp_path, make_commit_loss_hook(tmp_path)
    )
    expected = curves.flag(hours_df.filter(f"NOT {is_history()}")).filter(
        ANY_OUTLIER_FLAG
    )
    assert_same_rows(job.result(), expected.select(*job.result().columns))


def test_live_forecasts_match_batch_forecasts_from_stored_models(
    spark, odd_dir, tmp_path
):
    store = ModelStore(spark, f"{tmp_path}/models")
    store.save(fit_configured_models(spark, odd_dir))
    actual = run_stream_with_restart(
        lambda job_dir: LiveForecastJob(spark, job_dir, store, DEFAULT_SPLIT_DATE),
        odd_dir,
        tmp_path,
    ).result()
    holdout_df = BASIC_FEATURES.expand(
        read_table(spark, odd_dir, "farm_hours").filter(f"NOT {is_history()}")
    )
    valid_df = holdout_df.dropna(subset=BASIC_FEATURES.names)
    expected = clamp_predictions(
        store.load().predict(valid_df, BASIC_FEATURES.names, keep=["valid_time"])
    )
    assert_same_rows(actual, expected.select(*actual.columns))


def test_running_errors_deduplicate_redelivered_rows(spark, odd_dir, tmp_path):
    targets_df = read_targets(spark, odd_dir)
    forecasts_df = read_table(spark, odd_dir, "stored_forecasts")

    def redeliver() -> None:
        pq.write_table(
            pq.read_table(f"{odd_dir}/stored_forecasts.parquet")[:300],
            tmp_path / "inbox/again.parquet",
        )

    actual = run_stream_with_restart(
        lambda job_dir: RunningErrorsJob(spark, job_dir, targets_df),
        odd_dir,
        tmp_path,
        redeliver,
    ).result()
    expected = score(
        clamp_predictions(with_actuals(forecasts_df.distinct(), targets_df)),
        ["wf", "alg"],
    )
    assert_same_rows(actual.drop("last_written"), expected.drop("r2"))


def test_submission_output_is_append_only(spark, odd_dir, tmp_path):
    forecasts_df = read_table(spark, odd_dir, "stored_forecasts")
    initial_mtimes = {}

    def record_mtimes_and_redeliver() -> None:
        initial_mtimes.update(get_data_file_mtimes(tmp_path / "job/submission"))
        pq.write_table(
            pq.read_table(f"{odd_dir}/stored_forecasts.parquet")[:300],
            tmp_path / "inbox/again.parquet",
        )

    job = run_stream_with_restart(
        partial(SubmissionAppendJob, spark),
        odd_dir,
        tmp_path,
        record_mtimes_and_redeliver,
    )
    valid_df = clamp_predictions(
        forecasts_df.filter("prediction IS NOT NULL")
    ).distinct()
    assert_same_rows(
        job.result(),
        valid_df.selectExpr("batch_id", "id", "wf", "prediction AS production"),
    )
    input_df = nullify_non_finite(spark.read.parquet(f"{tmp_path}/inbox"))
    assert_same_rows(job.quarantined(), input_df.filter("prediction IS NULL"))
    final_mtimes = get_data_file_mtimes(tmp_path / "job/submission")
    assert initial_mtimes and initial_mtimes.items() <= final_mtimes.items()
    assert "RocksDB" in (tmp_path / "job/progress/submission/offsets/0").read_text()
    assert all(
        path.read_text().count("batch_id,id,wf,production") == 1
        for path in final_mtimes
    )
