"""Test text signals against brute force, the label model against known accuracies, and filtering against human labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_column_by_doc_id,
    generate_text,
    collect_sorted_records,
    stored,
)
from windrow.llm import queries
from windrow.llm.label_model import LabelingRule, estimate_accuracies
from windrow.llm.quality import RULES, score_quality
from windrow.llm.text_signals import add_text_signals

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_counts(text: str | None) -> list:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def spoilt(seed: int) -> str:
    """Generate deliberately corrupted test text, using the seed to pick one of four corruption types."""
    words = generate_text(seed, 150).split()
    return [
        " ".join(word + "###" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(
            [*words[:50], "stupid", *words[50:90], "Idiot,", *words[90:], "moron."]
        ),
    ][seed % 4]


def test_counts_match_brute_force(spark):
    random_texts = [
        "".join(
            random.Random(i).choices(["a ", "b ", "é", "\n", "\r", "#|", "\xa0"], k=i)
        )
        for i in range(200)
    ]
    half_repeated = " ".join([*map(str, range(30)), *"abcdefghijklmno" * 2])
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b c",
        "a b c",
        half_repeated,
        half_repeated + " a",
        generate_text(0, 49),
        generate_text(0, 50),
    ]
    actual = collect_sorted_records(
        score_quality(add_text_signals(create_documents_df(spark, texts)))
    )
    assert [[row[name] for name in COUNT_COLUMNS] for row in actual] == list(
        map(brute_counts, texts)
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)


def test_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.92, 0.97, 0.95, 0.91])
    accuracy_on_bad = np.array([0.8, 0.6, 0.4, 0.9, 0.15])
    is_good = rng.random(200_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good[:, None], accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random(is_correct.shape) < [0.9, 0.5, 0.8, 0.7, 1.0]
    )
    model = estimate_accuracies(
        [LabelingRule("", "", "")] * 5, *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    passes_all_rules = (votes >= 0).all(axis=1)
    assert ((model.posterior(votes) >= 0.5) == is_good).mean() > (
        passes_all_rules == is_good
    ).mean() + 0.05


@pytest.mark.parametrize("n_documents", [10**power for power in range(2, 13, 2)])
def test_estimates_converge_on_mostly_clean_corpus_of_any_size(n_documents):
    votes = np.array([[1, 1, 1], [0, 1, 1], [-1, -1, -1]])
    for counts in ([n_documents, 0, 0], [n_documents, n_documents // 50, 1]):
        all_pass_posterior, _, all_fail_posterior = estimate_accuracies(
            [LabelingRule("", "", "")] * 3, votes, np.array(counts)
        ).posterior(votes)
        assert all_pass_posterior > 0.99 and all_fail_posterior < 0.01


def test_tolerates_single_failed_rule_but_drops_low_quality_and_toxic_text(spark):
    price_list = (
        generate_text(1000, 100)
        + " for $5 or" * 2
        + "".join(f" {generate_text(i, 2)} ${i}" for i in range(16))
    )
    texts = [
        price_list,
        *(generate_text(i, 60 + 5 * i) for i in range(200)),
        *map(spoilt, range(40)),
    ]
    actual = collect_sorted_records(
        score_quality(add_text_signals(create_documents_df(spark, texts)))
    )
    assert actual[0]["objections"] == ["symbols"]
    assert [row["kept"] for row in actual] == [True] * 201 + [False] * 40


def test_keeps_on_topic_keyword_but_drops_multiple_toxicity_categories(
    spark, medium_dir
):
    # Both texts are synthetic.
    notice = (
        "From next Monday the town will collect trash twice a week. Please put your trash in the grey bin and leave "
        "it at the kerb before seven in the morning. Glass, paper and garden waste have their own containers, which "
        "we empty on Fridays. If your trash was missed, call the office and a crew will come back within two working "
        "days. Thank you for keeping our streets clean."
    )
    toxic_notice = notice.replace("the office", "the pathetic office")
    texts = [
        notice,
        toxic_notice,
        *(row["text"] for row in stored(medium_dir, "documents")),
    ]
    actual = collect_sorted_records(
        score_quality(add_text_signals(create_documents_df(spark, texts)).drop("text"))
    )
    assert [(row["objections"], row["kept"]) for row in actual[:2]] == [
        (["degrading"], True),
        (["contempt", "degrading"], False),
    ]


def test_posteriors_match_per_document_expectation_maximisation(spark):
    def reference_posteriors(
        rules: list[LabelingRule], votes: list[tuple]
    ) -> np.ndarray:
        prior_weight, votes_by_rule, p_good, p_bad = (
            10 + len(votes) / 1000,
            np.array(votes).T,
            *np.zeros((2, len(votes))),
        )
        for _ in range(500):
            joint_good = (p_good.sum() + 0.85 * prior_weight) / (
                p_good.sum() + p_bad.sum() + prior_weight
            )
            joint_bad = 1 - joint_good
            for rule, rule_votes in zip(rules, votes_by_rule):
                accuracy_on_good = (
                    p_good[rule_votes == 1].sum() + 0.98 * prior_weight
                ) / (p_good[rule_votes != 0].sum() + prior_weight)
                accuracy_on_good = min(max(accuracy_on_good, 0.9), rule.best_accuracy)
                accuracy_on_bad = max(
                    (p_bad[rule_votes == -1].sum() + 0.5 * prior_weight)
                    / (p_bad[rule_votes != 0].sum() + prior_weight),
                    1 - accuracy_on_good,
                )
                joint_good = joint_good * np.choose(
                    rule_votes + 1, [1 - accuracy_on_good, 1, accuracy_on_good]
                )
                joint_bad = joint_bad * np.choose(
                    rule_votes + 1, [accuracy_on_bad, 1, 1 - accuracy_on_bad]
                )
            p_good = joint_good / (joint_good + joint_bad)
            p_bad = joint_bad / (joint_good + joint_bad)
        return p_good

    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(i, 60) + " $ trash" * (i % 9 // 6 * i // 9) for i in range(90)),
        *map(spoilt, range(20)),
    ]
    vote_exprs = [
        f"array({', '.join(rule.vote for rule in rules)})" for rules in RULES.values()
    ]
    scored_df = score_quality(add_text_signals(create_documents_df(spark, texts)))
    actual, *votes = zip(
        *scored_df.selectExpr("quality_probability", *vote_exprs).collect()
    )
    np.testing.assert_allclose(
        actual,
        np.prod(list(map(reference_posteriors, RULES.values(), votes)), axis=0),
        atol=1e-6,
    )


@pytest.mark.parametrize(
    ("n_clean", "n_copies"), [(1, 0), (100, 0), (100, 60), (0, 30)]
)
def test_filtering_is_robust_to_class_imbalance(spark, n_clean, n_copies):
    texts = [generate_text(i, 100) for i in range(n_clean)] + [spoilt(0)] * n_copies
    kept_flags = collect_column_by_doc_id(
        score_quality(add_text_signals(create_documents_df(spark, texts))), "kept"
    )
    assert kept_flags == [True] * n_clean + [False] * n_copies


def test_report_agrees_with_held_out_labels(spark, medium_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_records(queries.quality_rules(spark, medium_dir))
    }
    for row in stored(medium_dir, "documents"):
        assert [
            results_by_id[row["doc_id"]][name] for name in COUNT_COLUMNS
        ] == brute_counts(row["text"])
    labels = [
        row
        for row in stored(medium_dir, "labels")
        if not results_by_id[row["doc_id"]]["base_failed"]
    ]

    def retention_rate(quality: int, toxic: int) -> float:
        return np.mean(
            [
                results_by_id[r["doc_id"]]["kept"]
                for r in labels
                if (r["quality"], r["toxic"]) == (quality, toxic)
            ]
        )

    assert (
        retention_rate(1, 0) > 0.97
        and retention_rate(0, 0) < 0.4
        and retention_rate(1, 1) < 0.4
    )
