"""Test the Wu-Manber search against brute force, and the decontamination report against reference SQL."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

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
from windrow.llm.decontamination import WuManber, find_contamination
from windrow.llm.queries_sql import BENCHMARK_DECONTAMINATION


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(1, 50), (2, 9), (3, 3), (5, 40), (10, 2), (10, 1000), (300, 2)],
)
def test_search_finds_every_occurrence(length, alphabet):
    rng = np.random.default_rng(length)
    symbols = rng.integers(-1, alphabet, 5000)
    patterns = np.unique(
        [
            symbols[i : i + length]
            for i in [0, 5000 - length, *rng.integers(4000, size=30)]
        ],
        axis=0,
    )
    pattern_indices = {tuple(pattern): index for index, pattern in enumerate(patterns)}
    windows = (tuple(symbols[i : i + length]) for i in range(len(symbols)))
    expected = [
        (i, pattern_indices[window])
        for i, window in enumerate(windows)
        if window in pattern_indices
    ]
    assert sorted(zip(*WuManber(patterns).occurrences(symbols))) == expected


@pytest.mark.parametrize("shard_bytes", [1 << 20, 25])
def test_spans_and_item_ids_match_hand_computed_values(spark, shard_bytes):
    items = [
        (10, "a b c d e f"),
        (9, "C, d; E f!"),
        (9, "é x"),
        (None, "solo"),
        (3, None),
        (4, "?!"),
    ]
    texts = ["z A-B c_d e z", "b c d e f z é X", "a b c", "d e f", "É x solo", None]
    benchmark_df = table(spark, "item_id long, text string", items)
    actual = collect_sorted_records(
        find_contamination(
            create_documents_df(spark, texts).coalesce(1), benchmark_df, 4, shard_bytes
        )
    )
    spans = [[tuple(span.values()) for span in row["hit_spans"]] for row in actual]
    assert spans == [[(1, 6)], [(0, 5), (6, 8)], [], [], [(2, 3)], []]
    assert [row["item_ids"] for row in actual] == [["10"], ["10", "9"], [], [], [], []]
    assert [(row["n_words"], row["n_hit"]) for row in actual] == [
        (7, 5),
        (8, 7),
        (3, 0),
        (3, 0),
        (3, 1),
        (0, 0),
    ]


def test_hits_match_brute_force(spark):
    def tokenize(text: str) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())

    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["Ho ", "ho,", "é ", "É-", "7\n", "x_"], k=size))
        for size in range(3, 120)
    ]
    items, expected = list(enumerate(texts[:12])), []
    for doc_words in map(tokenize, texts):
        hit_positions, item_ids = set(), set()
        for item_id, item_words in (
            (item_id, tokenize(text)) for item_id, text in items
        ):
            for window in (
                item_words[i : i + 5] for i in range(max(len(item_words) - 4, 1))
            ):
                for start in (
                    i
                    for i in range(len(doc_words))
                    if doc_words[i : i + len(window)] == window
                ):
                    hit_positions = hit_positions.union(
                        range(start, start + len(window))
                    )
                    item_ids = item_ids | {str(item_id)}
        expected.append((len(doc_words), len(hit_positions), sorted(item_ids)))
    result_df = find_contamination(
        create_documents_df(spark, texts),
        table(spark, "item_id long, text string", items),
        5,
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for row in collect_sorted_records(result_df)
    ] == expected


def test_report_matches_reference_sql(spark, medium_dir):
    expected = run_sql(BENCHMARK_DECONTAMINATION, medium_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_decontamination(spark, medium_dir), expected)


@pytest.mark.parametrize("n_items", [0, 30])
def test_report_matches_reference_sql_on_edge_cases(spark, tmp_path, n_items):
    def generate_repetitive_text(seed: int, n_words: int) -> str:
        return " ".join(
            random.Random(seed).choices(["Ho", "ho,", "é", "É", "7"], k=n_words)
        )

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((i % 25 or None, generate_repetitive_text(i, 10 * i)) for i in range(40)),
        (99, generate_text(0, 3000)),
    ]
    items = [
        (1, "ho " * 12),
        (2, generate_text(0, 40)),
        (None, "two words"),
        *((i % 20, generate_repetitive_text(-i, i)) for i in range(4, 30)),
    ]
    data_dir = write_corpus(tmp_path, rows, items[:n_items])
    assert_same_rows(
        queries.benchmark_decontamination(spark, data_dir),
        run_sql(BENCHMARK_DECONTAMINATION, data_dir),
    )


def test_long_benchmark_item_is_not_truncated(spark):
    item = generate_text(0, 100_000)
    benchmark_df = table(spark, "item_id long, text string", [(1, item)])
    result_df = find_contamination(
        create_documents_df(spark, [" ".join(item.split()[-10:]), item]), benchmark_df
    )
    assert [row["n_hit"] for row in collect_sorted_records(result_df)] == [10, 100_000]
