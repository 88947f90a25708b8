"""Tests for input file readers and the stores they load into. All file content, including bad records, is synthetic."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest

from tests.compare import assert_same_rows, get_data_file_mtimes
from tests.odd_tables import HEADER, RAW_FILES
from windrow.operators.weather import filter_invalid_times, with_valid_time
from windrow.plans.workspace import PipelineTables
from windrow.sources.files import CSV_OPTIONS
from windrow.sources.folder_tree import DeliveryStore, list_csv_files, read_lines
from windrow.sources.ingest import WeatherStore
from windrow.sources.records import PredictionStore, RunEntries, SubmissionTable
from windrow.sources.stores import AppendLog
from windrow.sources.tables import SCHEMAS, read_raw, read_table


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return read_table(spark, odd_dir, "csv_lines")


def test_read_lines_preserves_line_order(spark, tmp_path, configure):
    lines_by_path = {
        "drop/WF 1+/a.csv": [f"line {i}\r" for i in range(400)],
        "drop/WF2/sub/b.txt": ["only"],
    }
    for path, content in lines_by_path.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_bytes("\n".join(content).encode())
    configure("spark.sql.files.maxPartitionBytes", 500)
    actual = (
        read_lines(spark, str(tmp_path))
        .orderBy("line_id")
        .select("file_path", "line_text")
        .collect()
    )
    assert actual == [
        (path, text) for path, content in lines_by_path.items() for text in content
    ]


def test_list_csv_files_respects_max_depth(lines):
    files_by_path = {
        row.file_path: row[1:] for row in list_csv_files(lines, max_depth=1).collect()
    }
    assert (
        set(files_by_path) == set(list(RAW_FILES)[:5])
        and list_csv_files(lines, max_depth=0).count() == 4
    )
    assert files_by_path["drop1/WF1/X_train.csv"] == (
        "WF1",
        "X_train.csv",
        0,
        8,
        HEADER,
        6,
    )
    assert files_by_path["drop1/WF1/old/X_train.csv"] == (
        "WF1",
        "X_train.csv",
        1,
        0,
        None,
        None,
    )


def test_invalid_feature_lines_are_quarantined_with_first_error(spark, lines, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    parsed = store.load_features(lines).orderBy("line_id").collect()
    assert [row.status for row in parsed] == [
        "ok",
        "ok",
        "bad_fields",
        "bad_id",
        "bad_time",
        "bad_number",
        "ok",
        "ok",
    ]
    assert parsed[0][1:] == (
        "WF1",
        "train",
        "ok",
        1,
        datetime(2018, 5, 1, 1),
        1.5,
        -2.0,
        280.0,
        None,
    )
    assert parsed[5][4:] == (None,) * 6
    assert (
        store.features.read("WF 2+é").select("split", "id").collect()
        == [("test", 7)] * 2
    )
    quarantined = store.bad_lines.read().orderBy("line_id").collect()
    assert [row.line_text for row in quarantined] == RAW_FILES["drop1/WF1/X_train.csv"][
        5:
    ]


def test_targets_are_paired_only_when_row_counts_match(spark, lines, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    paired = (
        store.load_targets(lines)
        .orderBy("line_id")
        .select("row_no", "id", "aligned", "production")
        .collect()
    )
    expected_pairs = [(1, 0.5), (2, 1.5), (3, None), (None, 3.5), (5, None), (6, -0.25)]
    assert paired[:6] == [
        (i + 1, key, True, value) for i, (key, value) in enumerate(expected_pairs)
    ]
    assert paired[6:] == [(1, 7, False, None), (2, 7, False, None)]
    assert store.unequal.read().collect() == [("drop1/WF 2+é", "WF 2+é", "test", 2, 1)]
    assert store.targets.read().count() == 5


def test_weather_csv_load_is_lossless_and_idempotent(spark, odd_dir, tmp_path):
    read_raw(spark, odd_dir, "nwp_train").write.options(**CSV_OPTIONS).csv(
        f"{tmp_path}/delivered"
    )
    store = WeatherStore(spark, f"{tmp_path}/store")
    source_df = read_table(spark, odd_dir, "nwp_train")
    for _ in range(2):
        store.load("train", f"{tmp_path}/delivered", multiline=True)
    accepted_df = store.accepted("train").read()
    assert_same_rows(
        accepted_df,
        with_valid_time(source_df).select(*accepted_df.columns),
        tolerance=0,
    )
    assert_same_rows(
        store.rejected("train").read().fillna(""),
        filter_invalid_times(source_df).fillna(""),
    )
    totals_df = store.report(["train"]).selectExpr(
        "wf", "n_accepted + n_rejected AS count"
    )
    assert_same_rows(totals_df, source_df.groupBy("wf").count())


def test_read_table_accepts_provider_csv_headers_and_validates_column_order(
    spark, small_dir, tmp_path
):
    source_pdf = pd.read_parquet(f"{small_dir}/nwp_test.parquet")
    renamed_pdf = source_pdf.rename(
        columns=lambda name: name.upper().replace("H_D", "h_D-").replace("-0", "")
    )
    renamed_pdf = renamed_pdf.rename(columns={"TIME_TEXT": "Time"})
    assert {"ID", "NWP1_06h_D-2_U", "NWP4_12h_D_CLCT"} < set(renamed_pdf)
    renamed_pdf.to_csv(tmp_path / "nwp_test.csv", index=False)
    assert_same_rows(
        *(
            with_valid_time(read_table(spark, folder, "nwp_test"))
            for folder in (str(tmp_path), small_dir)
        )
    )

    source_pdf[[*source_pdf.columns[:3], *source_pdf.columns[:2:-1]]].to_parquet(
        tmp_path / "nwp_train.parquet"
    )
    with pytest.raises(ValueError, match="column 4 of .* is 'nwp4_12h_d0_clct'"):
        read_table(spark, str(tmp_path), "nwp_train")


def forecasts(spark, *rows):
    """Build a stored_forecasts DataFrame from (batch_id, wf, id, prediction, day written) tuples."""
    records = [
        (batch_id, wf, "KNN", key, value, datetime(2019, 2, day))
        for batch_id, wf, key, value, day in rows
    ]
    return spark.createDataFrame(records, SCHEMAS["stored_forecasts"])


def test_newer_batch_overwrites_only_its_farm_partition(spark, tmp_path):
    store = PredictionStore(spark, f"{tmp_path}/store")
    store.load(
        forecasts(
            spark,
            (1, "a", 1, 1.0, 5),
            (1, "a", 2, 2.0, 5),
            (2, "b", 3, -3.0, 5),
            (2, "b", 3, -3.0, 5),
        )
    )
    farm_b_mtimes = get_data_file_mtimes(tmp_path / "store/farm=b")
    updates_df = forecasts(spark, (3, "a", 2, None, 5), (4, "b", 3, 9.0, 4))
    store.load(updates_df)
    updated_mtimes = get_data_file_mtimes(tmp_path)
    store.load(updates_df)
    assert (
        farm_b_mtimes.items() < updated_mtimes.items()
        and get_data_file_mtimes(tmp_path) == updated_mtimes
    )
    assert set(store.read().select("wf", "id", "prediction").collect()) == {
        ("a", 2, None),
        ("b", 3, -3.0),
    }


def test_submission_merge_keeps_latest_valid_forecast_per_id(spark, tmp_path):
    table = SubmissionTable(spark, str(tmp_path))
    table.merge(forecasts(spark, *[(2, "a", key, 1.0, 5) for key in (1, 2, 3)]))
    updates_df = forecasts(
        spark,
        (1, "a", 1, 7.0, 5),
        (3, "a", 2, -7.0, 5),
        (3, "a", 3, None, 6),
        (1, "a", 10**10, 4.0, 1),
    )
    table.merge(updates_df)
    table.merge(updates_df)
    assert table.log.loads() == [0, 1]
    table.export()
    exported = pd.concat(
        pd.read_csv(path, dtype={"ID": str}) for path in tmp_path.glob("csv/*.csv")
    )
    assert dict(zip(exported.ID, exported.Production)) == {
        "1": 1.0,
        "2": 0.0,
        "3": 1.0,
        "10000000000": 4.0,
    }


def test_uncommitted_load_is_ignored_and_overwritten(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id bigint")
    log.append(spark.range(2))
    log.append(spark.range(50, 60))
    (tmp_path / "load=1/_SUCCESS").unlink()
    assert log.read().count() == 2
    log.append(spark.range(2, 3))
    log.append(spark.range(70, 80), load=1)
    assert sorted(row.id for row in log.read().collect()) == [0, 1, 2]


def test_run_log_is_deduplicated_and_append_only(spark, odd_dir, tmp_path):
    runs_df = read_table(spark, odd_dir, "model_runs")
    incremental_log = RunEntries(spark, f"{tmp_path}/in_parts")
    incremental_log.append(runs_df.where("run_id < 200"))
    initial_mtimes = get_data_file_mtimes(tmp_path)
    incremental_log.append(runs_df.where("run_id > 100"))
    incremental_log.append(runs_df)
    assert (
        incremental_log.log.loads() == [0, 1]
        and initial_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    )
    single_load_log = RunEntries(spark, f"{tmp_path}/at_once")
    single_load_log.append(runs_df)
    assert_same_rows(
        incremental_log.read(),
        single_load_log.read().dropDuplicates(["run_id", "kind", "name"]),
    )


def test_small_summary_partitions_are_written_in_parallel(spark, tmp_path):
    table = PipelineTables(spark, str(tmp_path)).feature_names
    table.replace(
        spark.range(40).selectExpr("'WF' || id AS wf", "array('t') AS features")
    )
    part_files = list(tmp_path.rglob("part-*.parquet"))
    assert len(part_files) == table.read().distinct().count() == 40
    assert (
        len({file.name.split("-")[1] for file in part_files})
        == spark.sparkContext.defaultParallelism
    )
