"""Input table schemas and readers. Reads the file or directory `<name>.parquet`, falling back to `<name>.csv`."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from windrow.functions.values import finite_or_null
from windrow.sources import files
from windrow.sources.forecast_columns import WEATHER_COLUMNS, normalise_column_name

WEATHER_VALUES_SCHEMA = ", ".join(f"{name} double" for name in WEATHER_COLUMNS)
WEATHER_HEADER = ("id", "wf", "time_text", *WEATHER_COLUMNS)
WEATHER_SCHEMA = f"id bigint, wf string, time_text string, {WEATHER_VALUES_SCHEMA}"

SCHEMAS = {
    "nwp_train": WEATHER_SCHEMA,
    "nwp_test": WEATHER_SCHEMA,
    "metered_output": "id bigint, production double",
    "farm_hours": """id bigint, wf string, valid_time timestamp_ntz,
        u double, v double, t double, clct double, production double""",
    "farm_settings": """wf string, top_frac_max double, sparse_bin_width double, frac_std double,
        threshold_type string, bottom_max double, alg string, k_best int""",
    "csv_lines": "line_id bigint, file_path string, line_text string",
    "stored_forecasts": """batch_id bigint, wf string, alg string, id bigint, prediction double,
        written_at timestamp_ntz""",
    "model_runs": """run_id bigint, wf string, alg string, split_date timestamp_ntz, feature_set string,
        started_at timestamp_ntz, run_status string, k_best int, selected_features array<string>,
        params array<struct<param: string, setting: string>>,
        scores struct<rmse: double, mae: double, r2: double, cape: double>, error_text string""",
    "cv_scores": """search_id bigint, wf string, alg string, candidate int, candidate_params string, fold int,
        rmse double, mae double, r2 double, cape double, fit_seconds double""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as stored. Raise ValueError if a weather table's columns don't match its schema."""
    parquet_path = f"{data_dir}/{table_name}.parquet"
    csv_path = f"{data_dir}/{table_name}.csv"
    if not files.exists(spark, parquet_path) and files.exists(spark, csv_path):
        return read_csv(spark, csv_path, SCHEMAS[table_name])
    if SCHEMAS[table_name] == WEATHER_SCHEMA:
        check_columns(
            spark.read.parquet(parquet_path).columns, WEATHER_HEADER, parquet_path
        )
    return spark.read.schema(SCHEMAS[table_name]).parquet(parquet_path)


def read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files, requiring each file's header to list the schema's columns in order.

    A malformed record fails the job. `multiline` allows line breaks inside quoted values, but
    prevents Spark from splitting a file across tasks.
    """
    expected_schema = StructType.fromDDL(schema)
    non_finite_options = {
        "nanValue": "nan",
        "positiveInf": "inf",
        "negativeInf": "-inf",
    }
    options = {**files.CSV_OPTIONS, **non_finite_options, "multiLine": multiline}
    header = spark.read.options(**options).csv(path).columns
    check_columns(
        [normalise_column_name(name) for name in header],
        expected_schema.fieldNames(),
        path,
    )
    source_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(header, expected_schema)
        ]
    )
    df = (
        spark.read.schema(source_schema)
        .options(enforceSchema=False, mode="FAILFAST", **options)
        .csv(path)
    )
    return files.restore_empty_farm_names(df.toDF(*expected_schema.fieldNames()))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, replacing non-finite doubles with null, as all operators expect."""
    return nullify_non_finite(read_raw(spark, data_dir, table_name))


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read metered production, deduplicated to one row per id. Assumes rows sharing an id are exact duplicates."""
    return read_table(spark, data_dir, "metered_output").distinct()


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in `input_dir`, using the schema of the input table `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nullify_non_finite(reader.parquet(input_dir))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in all double columns."""
    return df.selectExpr(
        *(
            (
                f"{finite_or_null(f'`{name}`')} AS `{name}`"
                if dtype == "double"
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def check_columns(
    actual_columns: Sequence[str], expected_columns: Sequence[str], source: str
) -> None:
    """Raise ValueError on the first column mismatch. Order matters because late runs are identified by position."""
    for position, (actual, expected) in enumerate(
        zip_longest(actual_columns, expected_columns), start=1
    ):
        if actual != expected:
            raise ValueError(
                f"column {position} of {source} is {actual!r}, expected {expected!r}"
            )
