"""Weak supervision: weight labeling rules that vote or abstain, without labelled data (Dawid and Skene, 1979).

Each document has a latent label, good or bad, and the rules are conditionally independent given that label. Spark
counts the vote patterns across the whole corpus. Expectation-maximisation (EM) then needs only those counts, at most
3 ** rules of them, to estimate the fraction of good documents and each rule's per-class accuracy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from windrow.operators.frames import explode_variants, aggregate_by

MAX_RULES = 12

# Priors for the fraction of good documents and for a rule's accuracy on each class. A rule targets a single defect, so
# it misses many bad documents.
PRIOR_GOOD_SHARE = 0.85
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.5

# The prior's pseudo-count is a few documents plus a fraction of the corpus, so that parameters the votes leave
# underdetermined converge at the same rate for any corpus size.
PRIOR_DOCUMENTS, PRIOR_SHARE = 10, 0.001

# A negative vote must lower a document's score and a positive one raise it, even if many duplicates skew the counts.
MIN_ACCURACY_ON_GOOD = 0.9


class LabelingRule(NamedTuple):
    """A rule that votes negative if the SQL predicate `bad` is true, else positive if `good` is true, else abstains.

    For a rule with known false positives, `best_accuracy` caps its estimated accuracy on good rows for any corpus.
    """

    name: str
    good: str
    bad: str
    best_accuracy: float = 1.0

    @property
    def vote(self) -> str:
        """SQL expression for the vote: 1, -1 or 0."""
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters: the fraction of good documents and each rule's accuracy on good and bad documents."""

    rules: tuple[LabelingRule, ...]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        prior, positive_weights, negative_weights = self._log_odds()
        return 1 / (
            1
            + np.exp(
                -(
                    prior
                    + (votes > 0) @ positive_weights
                    + (votes < 0) @ negative_weights
                )
            )
        )

    @property
    def posterior_sql(self) -> str:
        """SQL expression for the posterior over the columns that the rules reference."""
        prior, positive_weights, negative_weights = self._log_odds()
        terms = (
            f"CASE WHEN {rule.bad} THEN {negative_weight}D WHEN {rule.good} THEN {positive_weight}D ELSE 0D END"
            for rule, positive_weight, negative_weight in zip(
                self.rules, positive_weights, negative_weights
            )
        )
        return f"(1 / (1 + exp(-({prior}D + {' + '.join(terms)}))))"

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        acc_good = self.accuracy_on_good
        acc_bad = self.accuracy_on_bad
        prior = np.log(self.good_share / (1 - self.good_share))
        return prior, np.log(acc_good / (1 - acc_bad)), np.log((1 - acc_good) / acc_bad)


def fit_label_models(
    df: DataFrame, aspects: Mapping[str, Sequence[LabelingRule]]
) -> dict[str, LabelModel]:
    """Fit one model per named rule set in a single pass over `df`."""
    if not all(0 < len(rules) <= MAX_RULES for rules in aspects.values()):
        raise ValueError(f"an aspect needs 1 to {MAX_RULES} rules")
    pattern_exprs = (
        {
            "aspect": str(aspect_id),
            "pattern": " + ".join(
                f"{3**i} * (1 + {rule.vote})" for i, rule in enumerate(rules)
            ),
        }
        for aspect_id, rules in enumerate(aspects.values())
    )
    pattern_counts = (
        aggregate_by(
            explode_variants(df, [], pattern_exprs), ["aspect", "pattern"], n="count(*)"
        )
        .toArrow()
        .sort_by("pattern")
    )
    aspect_ids, patterns, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    models = {}
    for aspect_id, (name, rules) in enumerate(aspects.items()):
        votes = (
            patterns[aspect_ids == aspect_id, None] // 3 ** np.arange(len(rules)) % 3
            - 1
        )
        models[name] = estimate_accuracies(
            rules, votes, counts[aspect_ids == aspect_id]
        )
    return models


def estimate_accuracies(
    rules: Sequence[LabelingRule],
    votes: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-8,
    max_steps: int = 100_000,
) -> LabelModel:
    """Run EM on the distinct vote patterns until no posterior changes by more than `tolerance`."""
    pseudo_count = PRIOR_DOCUMENTS + PRIOR_SHARE * counts.sum()

    def smooth_rate(hits: np.ndarray, total: np.ndarray, prior: float) -> np.ndarray:
        return (hits + pseudo_count * prior) / (total + pseudo_count)

    n_good = n_bad = posterior = np.zeros(len(counts))
    for _ in range(max_steps):
        acc_good = smooth_rate(
            n_good @ (votes > 0), n_good @ (votes != 0), PRIOR_ACCURACY_ON_GOOD
        )
        acc_good = acc_good.clip(
            MIN_ACCURACY_ON_GOOD, [rule.best_accuracy for rule in rules]
        )
        acc_bad = smooth_rate(
            n_bad @ (votes < 0), n_bad @ (votes != 0), PRIOR_ACCURACY_ON_BAD
        ).clip(1 - acc_good)
        model = LabelModel(
            tuple(rules),
            smooth_rate(n_good.sum(), n_good.sum() + n_bad.sum(), PRIOR_GOOD_SHARE),
            acc_good,
            acc_bad,
        )
        posterior, prev_posterior = model.posterior(votes), posterior
        if np.abs(posterior - prev_posterior).max(initial=0) <= tolerance:
            return model
        n_good = counts * posterior
        n_bad = counts * (1 - posterior)
    raise RuntimeError(f"the rule accuracies did not settle in {max_steps} steps")
