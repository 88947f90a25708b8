"""Read the tables in a corpus directory: `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html), `embeddings` (vec_id, embedding, label) and `conversations` (conv_id,
turn, role, text). Tables may have additional columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.runtime import estimate_input_bytes
from windrow.sources import files

# A table below this size is usually one row group, which a single task would read.
SMALL_TABLE_BYTES = 16 << 20

# Cast to string on read, because some writers do not preserve the type of an all-null column.
_TEXT_COLUMNS = {"text", "lang", "source", "url", "html", "role"}


def has_corpus_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether `<name>.parquet` exists in `data_dir`."""
    return files.exists(spark, f"{data_dir}/{name}.parquet")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read `columns` (all by default) from `<name>.parquet`, repartitioning small tables to the default parallelism."""
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    string_casts = {
        column: raw_df[column].cast("string")
        for column in _TEXT_COLUMNS.intersection(raw_df.columns)
    }
    df = raw_df.withColumns(string_casts).select(*columns or "*")
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if estimate_input_bytes(df) < SMALL_TABLE_BYTES
        else df
    )
