"""Line-by-line ingestion of directory trees with the layout `<delivery>/<farm>/X_train.csv`.

The functions take a DataFrame of lines: `file_path` (relative to the root), `line_id` (increasing within a file) and
`line_text`. `read_lines` builds one from files. Feature files have a header and ids; target files have neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.times import parse_time
from windrow.functions.values import parse_id, parse_number
from windrow.operators.frames import derive, aggregate_by
from windrow.operators.ordering import number_rows
from windrow.runtime import run_concurrently, materialise
from windrow.sources import files
from windrow.sources.forecast_columns import VARIABLES
from windrow.sources.stores import FarmPartitionedTable

FEATURE_HEADER = "ID,Time,U,V,T,CLCT"

_TYPED_COLUMNS = ("id", "valid_time", *VARIABLES)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of all files under `root`, preserving line order even when a file is split across tasks."""
    root_depth = len(
        [part for part in files.qualify_path(spark, root).split("/") if part]
    )
    segments = "array_remove(split(url_decode(replace(_metadata.file_path, '+', '%2B')), '/'), '')"
    lines = (
        spark.read.options(recursiveFileLookup=True, lineSep="\n")
        .text(root)
        .selectExpr(
            f"array_join(filter({segments}, (segment, i) -> i >= {root_depth}), '/') AS file_path",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    numbered = number_rows(lines, [], ["file_path", "block_start", "place"])
    return numbered.selectExpr("row_no AS line_id", "file_path", "line_text")


def list_csv_files(lines: DataFrame, max_depth: int = 0) -> DataFrame:
    """List the CSV files at most `max_depth` levels below a farm directory, with their line count and first line."""
    with_depth = derive(
        _strip_bom_and_cr(lines), depth="size(split(file_path, '/')) - 3"
    )
    csv_lines = with_depth.filter(
        f"depth BETWEEN 0 AND {max_depth} AND endswith(file_path, '.csv')"
    )
    file_stats = aggregate_by(
        csv_lines,
        ["file_path", "depth"],
        n_lines="count_if(text != '')",
        first_line="min_by(text, IF(text != '', line_id, NULL))",
    )
    return file_stats.selectExpr(
        "file_path",
        "split_part(file_path, '/', 2) AS wf",
        "split_part(file_path, '/', -1) AS file_name",
        "depth",
        "n_lines",
        "first_line",
        "regexp_count(first_line, ',') + 1 AS n_fields",
    )


def parse_feature_lines(lines: DataFrame) -> DataFrame:
    """Parse each feature data line and set its `status`: 'ok' with typed fields, or the first validation error."""
    split_lines = derive(_filter_data_lines(lines, "X"), fields="split(text, ',')")
    numeric_fields = {
        name: f"get(fields, {position})"
        for position, name in enumerate(VARIABLES, start=2)
    }
    parsed = derive(
        split_lines,
        id=parse_id("fields[0]"),
        valid_time=parse_time("get(fields, 1)"),
        **{name: parse_number(field) for name, field in numeric_fields.items()},
    )
    bad_number = " OR ".join(
        f"({name} IS NULL AND {field} NOT IN ('', 'NaN'))"
        for name, field in numeric_fields.items()
    )
    validated = derive(
        parsed,
        status=f"""CASE WHEN size(fields) != {len(_TYPED_COLUMNS)} THEN 'bad_fields' WHEN id IS NULL THEN 'bad_id'
                        WHEN valid_time IS NULL THEN 'bad_time' WHEN {bad_number} THEN 'bad_number' ELSE 'ok' END""",
    )
    typed_exprs = (
        f"IF(status = 'ok', {name}, NULL) AS {name}" for name in _TYPED_COLUMNS
    )
    return validated.selectExpr(
        "line_id", "wf", "split", "status", *typed_exprs, "file_path", "line_text"
    )


def pair_targets(lines: DataFrame) -> DataFrame:
    """Join each feature data line to the `production` value at the same position in its target file.

    The files share no key other than position, so if their lengths differ, `aligned` is false and `production` is null.
    """
    parsed = _filter_data_lines(lines, "Xy").selectExpr(
        "folder",
        "wf",
        "split",
        "kind",
        "line_id",
        f"""IF(kind = 'X', {parse_id("substring_index(text, ',', 1)")}, NULL) AS id""",
        f"IF(kind = 'y', {parse_number('text')}, NULL) AS production",
    )
    numbered = number_rows(parsed, ["folder", "split", "kind"], ["line_id"])
    join_keys = ["folder", "split", "n_rows", "row_no"]
    targets = numbered.filter("kind = 'y'").selectExpr(
        *join_keys, "production", "true AS aligned"
    )
    joined = (
        numbered.filter("kind = 'X'")
        .drop("production")
        .join(targets, join_keys, "left")
    )
    return joined.selectExpr(
        "line_id",
        "wf",
        "split",
        "row_no + 1 AS row_no",
        "id",
        "aligned IS NOT NULL AS aligned",
        "production",
    )


def find_line_count_mismatches(lines: DataFrame) -> DataFrame:
    """Return the feature/target file pairs whose data line counts differ. A missing file counts as zero lines."""
    count_exprs = {
        "n_feature_lines": "count_if(kind = 'X')",
        "n_target_lines": "count_if(kind = 'y')",
    }
    line_counts = aggregate_by(
        _filter_data_lines(lines, "Xy"), ["folder", "wf", "split"], **count_exprs
    )
    return line_counts.filter("n_feature_lines != n_target_lines")


class DeliveryStore:
    """Stores parsed delivery data partitioned by farm and split, with quarantine tables for rejected input."""

    def __init__(self, spark: SparkSession, path: str):
        line_ddl = "line_id bigint, wf string, split string"
        feature_ddl = "id bigint, valid_time timestamp_ntz, " + ", ".join(
            f"{name} double" for name in VARIABLES
        )
        error_ddl = "status string, file_path string, line_text string"
        mismatch_ddl = "folder string, wf string, split string, n_feature_lines bigint, n_target_lines bigint"
        self.features = FarmPartitionedTable(
            spark, f"{path}/features", f"{line_ddl}, {feature_ddl}", ("split",)
        )
        self.bad_lines = FarmPartitionedTable(
            spark, f"{path}/quarantine", f"{line_ddl}, {error_ddl}"
        )
        self.targets = FarmPartitionedTable(
            spark,
            f"{path}/targets",
            f"{line_ddl}, id bigint, production double",
            ("split",),
        )
        self.unequal = FarmPartitionedTable(
            spark, f"{path}/unequal_pairs", mismatch_ddl
        )

    def load_features(self, lines: DataFrame) -> DataFrame:
        """Store valid lines as typed rows and quarantine invalid ones with their error. Returns each line's result."""
        parsed = materialise(
            derive(
                parse_feature_lines(lines),
                line_text="IF(status = 'ok', NULL, line_text)",
            )
        )
        run_concurrently(
            lines.sparkSession,
            lambda: self.features.replace(parsed.filter("status = 'ok'")),
            lambda: self.bad_lines.replace(parsed.filter("status != 'ok'")),
        )
        return parsed.drop("file_path", "line_text")

    def load_targets(self, lines: DataFrame) -> DataFrame:
        """Store aligned targets with their ids and record line count mismatches. Returns each line's result."""
        paired = materialise(pair_targets(lines))
        run_concurrently(
            lines.sparkSession,
            lambda: self.targets.replace(paired.filter("aligned AND id IS NOT NULL")),
            lambda: self.unequal.replace(find_line_count_mismatches(lines)),
        )
        return paired


def _strip_bom_and_cr(lines: DataFrame) -> DataFrame:
    """Add a `text` column: the line with one leading byte order mark and one trailing carriage return removed."""
    return derive(lines, text=r"regexp_replace(line_text, r'\A\x{FEFF}|\r\z', '')")


def _filter_data_lines(lines: DataFrame, kinds: str) -> DataFrame:
    """Return the non-empty, non-header lines of the feature (X) or target (y) files directly in a farm directory."""
    matching_lines = lines.filter(
        rf"file_path RLIKE r'\A[^/]*/[^/]*/[{kinds}]_(train|test)\.csv\z'"
    )
    return derive(
        _strip_bom_and_cr(matching_lines).filter(
            f"text NOT IN ('', '{FEATURE_HEADER}')"
        ),
        folder="substring_index(file_path, '/', 2)",
        wf="split_part(file_path, '/', 2)",
        kind="left(split_part(file_path, '/', 3), 1)",
        split="IF(endswith(file_path, '_train.csv'), 'train', 'test')",
    )
