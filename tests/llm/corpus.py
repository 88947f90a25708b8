"""Test data and table helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu é ñ ß".split()
_FUNCTION_WORDS = "a and in is it of the to".split()


def generate_text(seed: int, n_words: int, words_per_line: int = 15) -> str:
    """Generate lines of synthetic words mixed with function words. Different seeds share no long passage."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 3 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for i in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, n_words, words_per_line)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "two words",
    " \t leading  and trailing \r\n\x0b\x0c ",
    "NUL \x00 and \x1c separators\x85and\xa0wide\u2003spaces \u3000 \u2028 here",
    "ÉCOLE İstanbul ΟΔΟΣ Straße e\u0301 \u212a 🙂🙂 中文文本没有空格 ▁ ▁x",
    "it's <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <s> </s> 12345 'LL",
    "12 + 34 = 46 !!!",
    "x" * 3000,
    "ho " * 700,
]


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` via Arrow, so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def collect_column_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted by doc_id."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def collect_sorted_records(
    data: DataFrame | pa.Table, key: str = "doc_id"
) -> list[dict]:
    """Collect rows as dictionaries, sorted by `key`."""
    return (
        (data.toArrow() if isinstance(data, DataFrame) else data)
        .sort_by(key)
        .to_pylist()
    )


def stored(data_dir: str, name: str, key: str = "doc_id") -> list[dict]:
    """Read an input table as dictionaries, sorted by `key`."""
    return collect_sorted_records(pq.read_table(f"{data_dir}/{name}.parquet"), key)


def write_corpus(
    output_dir: Path, documents: Sequence[tuple], benchmark_items: Sequence[tuple] = ()
) -> str:
    """Write documents (doc_id, text) and benchmark items (item_id, text) to `output_dir` and return its path."""

    def to_columns(id_column: str, pairs: Sequence[tuple]) -> dict:
        return {
            id_column: pa.array([i for i, _ in pairs], "int64"),
            "text": pa.array([t for _, t in pairs], "string"),
        }

    nulls = pa.nulls(len(documents), pa.string())
    lengths = pa.array(
        [None if text is None else len(text) for _, text in documents], "int64"
    )
    columns = {
        **to_columns("doc_id", documents),
        "lang": nulls,
        "source": nulls,
        "n_chars": lengths,
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    pq.write_table(
        pa.table(to_columns("item_id", benchmark_items)),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))
