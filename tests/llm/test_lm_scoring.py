"""Tests for the language model: normalisation, gradients, learning from context and exact token counts."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_sorted_records,
    stored,
)
from windrow.llm import maxent, queries
from windrow.llm.lm_scoring import train_word_model
from windrow.llm.maxent import END_SYMBOL, FeatureConfig, MaxEnt

SMALL_FEATURES = FeatureConfig(bits=14)


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def brute_force_base_scores(train_texts: list, texts: list) -> list[tuple]:
    """Return the expected (n_tokens, n_known, train_tokens, base_score) for each text."""
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    freqs_per_text = [[counts[token] for token in tokenize(text)] for text in texts]
    scores = [
        pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in freqs), rel=1e-11
        )
        for freqs in freqs_per_text
    ]
    return [
        (len(freqs), sum(map(bool, freqs)), counts.total(), score)
        for freqs, score in zip(freqs_per_text, scores)
    ]


def extract_base_scores(rows: list[dict]) -> list[tuple]:
    return [
        (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"])
        for row in rows
    ]


def make_random_model(counts: list[int], features: FeatureConfig) -> MaxEnt:
    model = MaxEnt.untrained(counts, features)
    return replace(
        model,
        weights=np.random.default_rng(0)
        .normal(size=model.weights.shape)
        .astype(np.float16),
    )


@pytest.mark.parametrize(
    ("n_symbols", "width"), [(2, 8), (8, 8), (9, 2), (300, 8), (300, 32)]
)
def test_probabilities_sum_to_one_in_every_context(n_symbols, width):
    counts = [1000 // (symbol + 1) for symbol in range(n_symbols)]
    model = make_random_model(counts, FeatureConfig(bits=10, width=width))
    for context in ([], [1], [n_symbols - 1, 1, 1]):
        lifts = np.array(
            [
                model.lifts(np.array([*context, symbol]))[-1]
                for symbol in range(n_symbols)
            ]
        )
        assert np.ptp(lifts) > 0 and 10**lifts @ counts / sum(
            counts
        ) == pytest.approx(1, abs=1e-5)


def test_score_is_independent_of_preceding_text_and_batch_boundaries():
    model = make_random_model([1] * 50, SMALL_FEATURES)
    rng = np.random.default_rng(1)
    long_seq, short_seq = (
        np.append(rng.integers(1, 50, size), END_SYMBOL)
        for size in (maxent.BATCH_TOKENS - 7, 20)
    )
    np.testing.assert_allclose(
        model.lifts(np.append(long_seq, short_seq))[len(long_seq) :],
        model.lifts(short_seq),
        atol=1e-6,
    )


def test_update_matches_numerical_gradient():
    model = make_random_model([1] * 20, FeatureConfig(((1,),), bits=8, width=4))
    symbols = np.array([3, 7, 3, 9, END_SYMBOL])
    update = model.descend(symbols)

    def log_likelihood(row: int, col: int, epsilon: float) -> float:
        weights = model.weights.astype(np.float32)
        weights[row, col] += epsilon
        return replace(model, weights=weights).lifts(symbols).sum() * math.log(10)

    for row, count, delta in zip(*update):
        gradient = [
            (log_likelihood(row, col, 0.01) - log_likelihood(row, col, -0.01)) / 0.02
            for col in range(4)
        ]
        np.testing.assert_allclose(
            delta * (maxent.PRIOR_PRECISION + count / 4), gradient, atol=3e-3
        )


def test_flat_and_tree_aggregation_of_updates_match():
    model = make_random_model([1] * 20, FeatureConfig(bits=8))
    rng = np.random.default_rng(2)
    updates = [model.descend(rng.integers(20, size=size)) for size in (3, 500, 0, 60)]
    flat = model.combine(updates)
    nested = model.combine([model.combine(updates[:2]), model.combine(updates[2:])])
    for flat_field, nested_field in zip(flat, nested):
        np.testing.assert_allclose(flat_field, nested_field, atol=2e-3)


@pytest.mark.parametrize("needed", [(1,), (2,), (1, 2)])
def test_each_feature_template_learns_its_context_dependency(needed):
    rng = np.random.default_rng(3)
    texts = np.column_stack(
        [
            rng.integers(1, 7, 30_000),
            rng.integers(7, 13, 30_000),
            np.zeros((30_000, 2), int),
        ]
    )
    texts[:, 2] = 13 + sum(texts[:, 2 - distance] for distance in needed) % 6

    def mean_lift(templates: tuple) -> float:
        model = MaxEnt.untrained(
            np.bincount(texts.ravel()).tolist(), FeatureConfig(templates, bits=14)
        )
        return (
            model.updated([model.descend(texts[1000:].ravel())])
            .lifts(texts[:1000].ravel())[2::4]
            .mean()
        )

    assert mean_lift((needed,)) > mean_lift(tuple({(1,), (2,)} - {needed})) + 0.5


def test_counts_are_exact_for_frequent_rare_long_and_unseen_words(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[-3:],
        *(generate_text(seed, 150) for seed in range(20)),
    ]
    texts = [*train_texts, generate_text(99, 30_000), "x" * 64 + "y", "HO Ho hO"]
    model = train_word_model(
        create_documents_df(spark, train_texts),
        SMALL_FEATURES,
        n_rounds=1,
        most_listed=40,
    )
    assert 0 < len(model.counts.frequent.words) <= 40
    actual = collect_sorted_records(model.score(create_documents_df(spark, texts)))
    assert extract_base_scores(actual) == brute_force_base_scores(train_texts, texts)
    assert actual[0]["score"] == actual[1]["score"] and all(
        -math.inf < row["score"] < 0 for row in actual
    )


def test_scores_depend_on_word_order_but_not_partitioning(spark):
    def make_cyclic_words(seed: int) -> list[str]:
        return [f"w{(seed + step) % 23}" for step in range(60)]

    train_df = create_documents_df(
        spark, [" ".join(make_cyclic_words(seed)) for seed in range(300)]
    )
    test_df = create_documents_df(
        spark,
        [
            " ".join(make_cyclic_words(7)),
            " ".join(random.Random(0).sample(make_cyclic_words(7), 60)),
        ],
    )
    ordered, shuffled = collect_sorted_records(
        train_word_model(train_df, SMALL_FEATURES, n_rounds=2, shard_tokens=120).score(
            test_df
        )
    )
    assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
    assert ordered["perplexity"] < 5 and shuffled["perplexity"] > 23
    repartitioned_model = train_word_model(
        train_df.repartition(3), SMALL_FEATURES, n_rounds=2, shard_tokens=120
    )
    assert collect_sorted_records(repartitioned_model.score(test_df)) == [
        ordered,
        shuffled,
    ]


def test_model_trained_on_empty_corpus_scores_zero(spark):
    (row,) = collect_sorted_records(
        train_word_model(
            create_documents_df(spark, []), SMALL_FEATURES, n_rounds=1
        ).score(create_documents_df(spark, ["two words"]))
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
        row["score"],
    ) == (3, 0, 0, 0, 0)


def test_report_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    docs = stored(medium_dir, "documents")
    actual = collect_sorted_records(queries.lm_scoring(spark, medium_dir))
    held_out = [crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    assert [row["held_out"] for row in actual] == held_out
    train_texts = [
        doc["text"] for doc, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    assert extract_base_scores(actual) == brute_force_base_scores(
        train_texts, [doc["text"] for doc in docs]
    )
    assert (
        np.mean([row["score"] > row["base_score"] for row in actual if row["held_out"]])
        > 0.9
    )
