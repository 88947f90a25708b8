"""File format options, and file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.functions.times import TIME_FORMAT

# A row can hold a fitted model of several megabytes, so Parquet must check the page size from the first row on.
PARQUET_OPTIONS = {"parquet.page.size.row.check.min": "1"}

# Disable compression, dictionary encoding and delta encoding so that on-disk size matches the values' size in memory.
PLAIN_PARQUET_OPTIONS = {
    **PARQUET_OPTIONS,
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "PARQUET_1_0",
}

# Comma-separated with a header and RFC 4180 quoting. Whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
}

# Files written by this package are small enough not to need splitting, so they can contain multiline values.
INTERNAL_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "lineSep": "\n",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def restore_empty_farm_names(rows: DataFrame) -> DataFrame:
    """Restore empty farm names, which CSV can't distinguish from null. Farm names are never actually null."""
    return rows.fillna({"wf": ""}) if "wf" in rows.columns else rows


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under `path`."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = locate(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a small new file, failing if it already exists."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising `FileExistsError` if the destination exists or the rename fails."""
    (file_system, source), (_, destination) = locate(spark, path), locate(
        spark, new_path
    )
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise FileExistsError(f"{path} could not become {new_path}")
