"""Test language identification against a reference naive Bayes, and its accuracy on held-out documents."""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    collect_sorted_records,
    stored,
    table,
)
from windrow.llm import queries
from windrow.llm.language import MAX_LANGUAGES, NGramHasher, train_language_model


def count_ngrams(text: str) -> Counter:
    padded = f" {text.lower()} "
    return Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )


def test_counts_each_ngram_once_in_long_text():
    texts = ["Abba 中" * 50_000, None, "", "ab", generate_text(0, 3)]
    counts = np.zeros((len(texts), 1 << 20), int)
    for row_indices, buckets, partial_counts in NGramHasher(bits=20).counts(
        pa.array(texts)
    ):
        np.add.at(counts, (row_indices, buckets), partial_counts)
    expected = [sorted(count_ngrams(text).values()) if text else [] for text in texts]
    assert [sorted(row[row > 0]) for row in counts] == expected


def test_scores_match_naive_bayes_without_hashing(spark):
    examples = [
        ("the cat", "en"),
        ("a hat", "en"),
        ("der Hut", "de"),
        ("ignored", None),
        (None, "fr"),
    ]
    model = train_language_model(
        table(spark, "text string, lang string", examples), smoothing=0.5
    )

    def log_joint(text: str, language: str) -> float:
        example_counts = [
            count_ngrams(example) for example, lang in examples if lang == language
        ]
        language_counts = sum(example_counts, Counter())
        terms = (
            n
            * math.log(
                (language_counts[ngram] + 0.5) / (language_counts.total() + 0.5 * 2**16)
            )
            for ngram, n in count_ngrams(text).items()
        )
        return math.log(len(example_counts) / 3) + sum(terms)

    texts = ["hut", "that", "e", None, "", "12 ?!"]
    predictions = collect_sorted_records(
        model.identify(create_documents_df(spark, texts))
    )
    assert [row["lang_pred"] for row in predictions] == [
        "de",
        "en",
        "en",
        "und",
        "und",
        "und",
    ]
    expected = [
        1 / (1 + math.exp(-abs(log_joint(text, "en") - log_joint(text, "de"))))
        for text in texts[:3]
    ]
    assert [row["score"] for row in predictions] == pytest.approx(
        [*expected, 0, 0, 0], abs=1e-5
    )


def test_ties_break_alphabetically_and_empty_training_set_predicts_und(spark):
    for examples, expected in ([("same", "sv"), ("same", "da")], ("da", 0.5)), (
        [],
        ("und", 0.0),
    ):
        model = train_language_model(table(spark, "text string, lang string", examples))
        assert (
            model.identify(create_documents_df(spark, ["same"]))
            .select("lang_pred", "score")
            .first()
            == expected
        )


def test_raises_on_too_many_languages(spark):
    examples_df = table(
        spark,
        "text string, lang string",
        [("a", str(i)) for i in range(MAX_LANGUAGES + 1)],
    )
    with pytest.raises(ValueError, match="more than"):
        train_language_model(examples_df.repartition(2))


def test_report_is_accurate_without_leaking_held_out_labels(
    spark, medium_dir, tmp_path
):
    rows = stored(medium_dir, "documents")
    held_out = [crc32(str(row["doc_id"]).encode()) % 3 == 1 for row in rows]
    masked_rows = [
        {**row, "lang": "hidden"} if is_held_out else row
        for row, is_held_out in zip(rows, held_out)
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    predictions = collect_sorted_records(queries.language_id(spark, str(tmp_path)))
    assert [row["held_out"] for row in predictions] == held_out
    assert all(
        0 <= row["score"] <= 1 and row["lang_pred"] != "hidden" for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == truth["lang"]
                for row, truth in zip(predictions, rows)
                if row["held_out"]
            ]
        )
        > 0.97
    )
