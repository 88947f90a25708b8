"""Contract tests for every operator and stage: nulls, duplicate rows, column name conflicts and empty tables."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, write_corpus
from windrow.llm import bpe
from windrow.llm.decontamination import find_contamination
from windrow.llm.language import train_language_model
from windrow.llm.licences import detect_licences, inherit_licences
from windrow.llm.line_dedup import drop_common_lines
from windrow.llm.lm_scoring import train_word_model
from windrow.llm.quality import score_quality
from windrow.llm.simhash import add_fingerprints, cluster_near_duplicates
from windrow.llm.suffix_dedup import remove_repeated_passages
from windrow.llm.tables import read_corpus_table
from windrow.llm.text_signals import add_text_signals
from windrow.llm.token_counts import count_tokens
from windrow.llm.tokenizer_files import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    get_tokenizer_path,
)
from windrow.llm.url_filter import filter_urls
from windrow.runtime import BROADCAST_BYTES_KEY, run_concurrently

SCHEMA = (
    "doc_id long, text string, lang string, repository string, path string, url string"
)
DUPLICATE_ROW = (
    100,
    generate_text(1, 120),
    "en",
    "site",
    "a/b.txt",
    "https://example.org/a/1",
)
ROWS = [
    *((i, text, None, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (100, generate_text(2, 120), "de", "site", "", ""),
    (None, generate_text(3, 120), "en", "", "LICENSE", "://"),
    (None, None, None, None, None, None),
    (
        101,
        generate_text(4, 200_000),
        "en",
        "site",
        "long.txt",
        "http://example.org/" + "a/" * 5000,
    ),
]

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMNS = """computed carried_0 id_hash text_hash lines key position _salt _slot _ways _place shape folder component
    _word _bits check owner lift log_counts lot a.b `c`""".split()

# Operators, each keyed by one of its output columns.
OPERATORS = {
    "n_dropped": drop_common_lines,
    "n_tokens": lambda df: count_tokens(df, get_tokenizer_path(COUNTING_TOKENIZER)),
    "kept": lambda df: score_quality(add_text_signals(df)),
    "n_removed": remove_repeated_passages,
    "score": lambda df: train_language_model(df).identify(df),
    "inherited": lambda df: inherit_licences(detect_licences(df)),
    "n_hit": lambda df: find_contamination(
        df, df.withColumnRenamed("doc_id", "item_id").filter("item_id < 101")
    ),
    "verdict": filter_urls,
    "decoded": lambda df: bpe.decode(
        bpe.encode(df, path := get_tokenizer_path(ENCODING_TOKENIZER)), path
    ),
    "component_size": lambda df: cluster_near_duplicates(add_fingerprints(df)),
    "perplexity": lambda df: train_word_model(df, n_rounds=1).score(df),
}


def create_df_with_extra_columns(spark, rows, column_names):
    columns = (F.lit("carried").alias(name) for name in column_names)
    return table(spark, SCHEMA, rows).select("*", *columns)


@pytest.mark.parametrize("result_column", OPERATORS)
def test_operator_returns_every_row_and_preserves_extra_columns(spark, result_column):
    def make_job(rows):
        return lambda: OPERATORS[result_column](
            create_df_with_extra_columns(
                spark, rows, [*CONFLICTING_COLUMNS, result_column.upper()]
            )
        ).toArrow()

    result, empty_result = run_concurrently(spark, make_job(ROWS), make_job([]))
    actual = result.to_pylist()
    row_counts = Counter(
        (row["doc_id"], row["text"], row["lang"], row["repository"], row["url"])
        for row in actual
    )
    assert row_counts == Counter((*row[:4], row[5]) for row in ROWS)
    assert all(row[name] == "carried" for row in actual for name in CONFLICTING_COLUMNS)
    assert result_column.upper() not in result.column_names
    assert all(row[result_column] not in (None, "carried") for row in actual)
    first, second = (row for row in actual if row["text"] == DUPLICATE_ROW[1])
    assert first == second
    assert (
        empty_result.num_rows == 0 and empty_result.column_names == result.column_names
    )


@pytest.mark.parametrize(
    "result_column",
    ["n_dropped", "n_removed", "inherited", "verdict", "component_size"],
)
def test_operator_returns_same_rows_with_broadcast_disabled(
    spark, configure, result_column
):
    null_id_row = (None, DUPLICATE_ROW[1], None, None, None, None)
    df = create_df_with_extra_columns(
        spark, [*ROWS[:-1], *[DUPLICATE_ROW, null_id_row] * 20], CONFLICTING_COLUMNS
    )

    def collect_row_counts() -> Counter:
        return Counter(map(repr, OPERATORS[result_column](df).toArrow().to_pylist()))

    with_broadcast = collect_row_counts()
    configure(BROADCAST_BYTES_KEY, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert collect_row_counts() == with_broadcast


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    # Five rows are clean prose. The five rows without words form one duplicate group, and DUPLICATE_ROW forms another.
    list(
        zip(
            [stage for _, stage in STAGES],
            [5, len(ROWS), len(ROWS) - 5, len(ROWS) - 2, len(ROWS)],
        )
    ),
    ids=[name for name, _ in STAGES],
)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, tmp_path, stage, n_kept
):
    corpus_dir = write_corpus(
        tmp_path, [], [(None, None), (1, ""), (2, DUPLICATE_ROW[1])]
    )

    def make_job(rows):
        return lambda: stage(
            spark, create_df_with_extra_columns(spark, rows, extra_columns), corpus_dir
        ).toArrow()

    extra_columns = [
        *CONFLICTING_COLUMNS,
        "kept",
        "n_words",
        "kept_text",
        "simhash",
        "component_id",
        "contaminated",
    ]
    result, empty_result = run_concurrently(spark, make_job(ROWS), make_job([]))
    assert result.num_rows == n_kept and empty_result.num_rows == 0
    assert (
        result.column_names[6 : 6 + len(extra_columns)] == extra_columns
        and empty_result.column_names == result.column_names
    )
    assert all(set(result[name].to_pylist()) == {"carried"} for name in extra_columns)


def test_read_preserves_columns_and_casts_null_type_to_string(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1], "text": pa.nulls(1), "a.b": [2.5]}),
        tmp_path / "documents.parquet",
    )
    docs_df = read_corpus_table(spark, str(tmp_path), "documents")
    assert docs_df.dtypes == [
        ("doc_id", "bigint"),
        ("text", "string"),
        ("a.b", "double"),
    ]
    assert drop_common_lines(docs_df).collect() == [(1, None, 2.5, "", 1, 0, [])]
