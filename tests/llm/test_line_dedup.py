"""Tests for line deduplication against hand-computed cases and Python and SQL reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_sorted_records,
    run_sql,
    table,
    write_corpus,
)
from windrow.llm import queries
from windrow.llm.line_dedup import drop_common_lines, deduplicate_lines
from windrow.llm.queries_sql import LINE_DEDUP
from windrow.runtime import BROADCAST_BYTES_KEY

FOOTER = "Subscribe to our letter"


def test_common_line_is_kept_only_in_last_document(spark):
    rare_line = "Only two documents have this"
    short_line = "é" * 19
    min_length_line = "é" * 20
    texts = [
        f"first\n{FOOTER}\n{rare_line}\n{FOOTER}\n{short_line}\n{min_length_line}",
        f"\t {FOOTER.upper()}\x0b\x0c\r\n{rare_line}\n{rare_line}\n{short_line} \n{min_length_line}\n",
        f"{FOOTER}\n{FOOTER}\n{short_line}\n{min_length_line.upper()}",
        f"\xa0{FOOTER}\n{min_length_line}",
        None,
    ]
    actual = collect_sorted_records(
        drop_common_lines(create_documents_df(spark, texts))
    )
    assert [row["dropped_lines"] for row in actual] == [[1, 3, 5], [0, 4], [], [], []]
    assert [row["n_lines"] for row in actual] == [6, 6, 4, 2, 1]
    expected = [
        f"first\n{rare_line}\n{short_line}",
        f"{rare_line}\n{rare_line}\n{short_line} \n",
        *texts[2:4],
        "",
    ]
    assert [row["kept_text"] for row in actual] == expected


def test_updates_n_chars_for_shortened_documents(spark):
    rows = [(0, f"é\n{FOOTER}", 25), (1, FOOTER, 23), (2, FOOTER, 23), (3, None, None)]
    result_df = deduplicate_lines(
        table(spark, "doc_id long, text string, n_chars long", rows)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, "é", 1),
        (1, "", 0),
        *rows[2:],
    ]


def test_kept_lines_match_python_reference(spark):
    rng = random.Random(0)
    pool = [
        prefix + case_fn(generate_text(i, 3))
        for i in range(150)
        for case_fn in (str, str.upper)
        for prefix in ("", " \t", "\xa0")
    ]
    docs = [rng.choices([*pool, ""], k=rng.randint(1, 9)) for _ in range(200)]
    doc_ids_by_line = defaultdict(set)

    def normalise(line: str) -> str:
        return line.encode().strip().lower().decode()

    for doc_id, lines in enumerate(docs):
        for line in lines:
            doc_ids_by_line[normalise(line)].add(doc_id)
    last_doc_by_line = {
        line: max(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(doc_ids) >= 3
    }
    expected = [
        "\n".join(
            line for line in lines if last_doc_by_line.get(normalise(line), i) == i
        )
        for i, lines in enumerate(docs)
    ]
    actual = collect_sorted_records(
        drop_common_lines(create_documents_df(spark, list(map("\n".join, docs))))
    )
    assert last_doc_by_line and [row["kept_text"] for row in actual] == expected


def test_report_matches_sql_reference(spark, medium_dir):
    assert_same_rows(
        queries.line_dedup(spark, medium_dir), run_sql(LINE_DEDUP, medium_dir)
    )


def test_handles_skewed_lines_and_null_or_duplicate_ids_without_broadcast(
    spark, configure, tmp_path
):
    configure(BROADCAST_BYTES_KEY, 0)
    same_id_line = "Three rows under one id have this"
    rows = [(i, f"{generate_text(i % 40, 20)}\n{FOOTER}") for i in range(100)] + list(
        enumerate(EDGE_CASE_TEXTS * 3, 100)
    )
    rows += [
        (None, FOOTER),
        (7, same_id_line),
        (7, same_id_line),
        (7, f"{FOOTER}\n{same_id_line}"),
    ]
    rows += [(-1, f"{FOOTER}\nshort\n" * 50_000)]
    corpus_dir = write_corpus(tmp_path, rows)
    assert_same_rows(
        queries.line_dedup(spark, corpus_dir), run_sql(LINE_DEDUP, corpus_dir)
    )
