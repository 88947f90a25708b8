"""Test learning toxic stems from labels, and the rules that count them. All texts and toxic words are synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_column_by_doc_id,
    generate_text,
    collect_sorted_records,
    table,
    write_corpus,
)
from windrow.llm import queries
from windrow.llm.learned_stems import learn_stems
from windrow.llm.tables import read_corpus_table
from windrow.llm.text_signals import STEM_COUNT_COLUMNS, add_text_signals

LABELS_SCHEMA = "doc_id long, toxic int"


def rant(seed: int) -> str:
    rng = random.Random(seed)
    toxic_words = [
        stem + "".join(rng.choices(string.ascii_lowercase, k=3))
        for stem in ["Grm", "qxö"] * 4
    ]
    return f"{generate_text(seed, 100)} {', '.join(toxic_words)}!"


def test_stem_counts_match_brute_force(spark):
    stems = ["lea", "two ", "中文文", "it's ", "a<|", "xxx", "s.r"]
    texts = [*EDGE_CASE_TEXTS, "Lea leak (LEAD) plea twofold TWO! sir s.ry"]

    def count_stem_matches(text: str | None) -> int:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = (
            word.strip(string.punctuation)
            for word in re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        )
        return sum(
            word + " " in stems or word[:-1].startswith(tuple(stems)) for word in words
        )

    actual = [
        sum(row[name] for name in STEM_COUNT_COLUMNS)
        for row in collect_sorted_records(
            add_text_signals(create_documents_df(spark, texts), stems)
        )
    ]
    assert actual == list(map(count_stem_matches, texts)) and actual[-1] == 4


def test_learns_injected_stems_ignoring_builtin_words_and_near_duplicates(spark):
    toxic_texts = (
        [rant(i) + " idiot" for i in range(40)]
        + [f"{rant(0)} {i}" for i in range(30)]
        + [rant(1)] * 100
    )
    clean_texts = [generate_text(i, 100) for i in range(100, 400)] + [
        *EDGE_CASE_TEXTS,
        generate_text(0, 1) * 100_000,
    ]
    labels = [
        (i, int(i < len(toxic_texts))) for i in range(len(toxic_texts + clean_texts))
    ]
    labels += [(0, 1), (1, 0), (2, None), (None, 1), (9999, 1)]
    docs_df = create_documents_df(spark, toxic_texts + clean_texts).withColumns(
        {"toxic": F.lit(0), "stem": F.lit("own")}
    )
    assert learn_stems(docs_df, table(spark, LABELS_SCHEMA, labels)) == ["grm", "qxö"]
    assert (
        learn_stems(docs_df, table(spark, LABELS_SCHEMA, labels), sample_size=7) == []
    )


@pytest.mark.parametrize(("n_texts", "label"), [(0, 1), (40, 1), (40, 0), (40, None)])
def test_learns_no_stems_unless_both_classes_are_present(spark, n_texts, label):
    labels_df = table(spark, LABELS_SCHEMA, [(i, label) for i in range(40)])
    assert (
        learn_stems(
            create_documents_df(spark, list(map(rant, range(n_texts)))), labels_df
        )
        == []
    )


def test_report_and_pipeline_drop_unlabelled_toxic_documents_but_keep_single_match(
    spark, tmp_path
):
    texts = [rant(i) if i % 10 == 0 else generate_text(i, 100) for i in range(600)] + [
        f"{generate_text(600, 100)} Grmbach."
    ]
    data_dir = write_corpus(tmp_path, list(enumerate(texts)))
    assert all(collect_column_by_doc_id(queries.quality_rules(spark, data_dir), "kept"))

    labelled_ids = list(range(300))
    labels = pa.table(
        {"doc_id": labelled_ids, "toxic": [int(i % 10 == 0) for i in labelled_ids]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    clean_ids = [i for i in range(601) if i % 10 or i == 600]
    assert [
        row["doc_id"]
        for row in collect_sorted_records(queries.quality_rules(spark, data_dir))
        if row["kept"]
    ] == clean_ids
    filtered_df = corpus_pipeline.filter_by_quality(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    assert [row["doc_id"] for row in collect_sorted_records(filtered_df)] == clean_ids
