"""Quality filtering with weak supervision: votes from heuristic rules are combined into a posterior probability.

When every rule must pass, a single false positive discards a good document. Here each rule is instead weighted by its
agreement with the other rules across the corpus. Form and tone have separate label models because abusive text is
usually well formed, and a document must score well on both. If stems are provided (see `learned_stems`), a third model
covers abusive terms missing from the English word lists.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from windrow.llm.columns import PassthroughColumns
from windrow.llm.label_model import LabelingRule, fit_label_models
from windrow.llm.text_signals import SIGNALS, STEM_COUNT_COLUMNS, add_text_signals
from windrow.operators.frames import derive
from windrow.runtime import materialise

# Hard filter for documents that are too short or too repetitive to train on, regardless of the rule votes.
MIN_WORDS = 50
BASE_FAILED_EXPR = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words"


def _ratio(numerator: str, denominator: str = "n_words") -> str:
    """Build a SQL ratio that is null for texts too short for it to be meaningful, so that the rule abstains."""
    return f"IF(n_words >= 20, {numerator} / {denominator}, NULL)"


def _lower_is_better_rule(
    name: str, expr: str, good_threshold: float, bad_threshold: float
) -> LabelingRule:
    return LabelingRule(
        name, f"{expr} <= {good_threshold}", f"{expr} >= {bad_threshold}"
    )


def _abuse_rule(category: str, innocent_share: float = 0.0) -> LabelingRule:
    """Build the rule for one category of abusive words.

    The categories are disjoint, so agreement between their rules is informative. Abusive text tends to mix categories,
    while benign text on a related topic repeats just one.
    """
    return LabelingRule(
        category,
        f"n_{category} = 0",
        f"n_{category} >= 3 OR {_ratio(f'n_{category}')} >= 0.005",
        1 - innocent_share,
    )


_SHORT_WORDS = _ratio("n_short_words")
_WORD_LENGTH = _ratio("word_chars")
_AMBIGUOUS_KINDS = ("stupidity", "contempt", "revulsion", "mockery", "degrading")

RULES: Mapping[str, Sequence[LabelingRule]] = {
    "form": (
        _lower_is_better_rule("symbols", _ratio("n_symbols"), 0.03, 0.1),
        _lower_is_better_rule(
            "punctuation", _ratio("n_punctuation", "word_chars"), 0.1, 0.2
        ),
        _lower_is_better_rule(
            "letterless_words", _ratio("n_letterless_words"), 0.1, 0.2
        ),
        _lower_is_better_rule("shouting", _ratio("n_shouted_words"), 0.2, 0.5),
        _lower_is_better_rule("repeated_phrases", _ratio("n_repeat_words"), 0.2, 0.4),
        _lower_is_better_rule(
            "repeated_lines", _ratio("n_dup_lines", "n_text_lines"), 0.1, 0.3
        ),
        _lower_is_better_rule("one_word_dominates", _ratio("n_top_word"), 0.2, 0.3),
        LabelingRule(
            "no_function_words", f"{_SHORT_WORDS} >= 0.12", f"{_SHORT_WORDS} <= 0.05"
        ),
        LabelingRule(
            "word_length",
            f"{_WORD_LENGTH} BETWEEN 3.5 AND 8",
            f"{_WORD_LENGTH} NOT BETWEEN 3 AND 10",
        ),
    ),
    "tone": (
        _abuse_rule("name_calling"),
        _abuse_rule("profanity"),
        *(_abuse_rule(category, innocent_share=0.005) for category in _AMBIGUOUS_KINDS),
    ),
}


def with_stem_rules(
    rule_groups: Mapping[str, Sequence[LabelingRule]], stems: Sequence[str]
) -> Mapping[str, Sequence[LabelingRule]]:
    """Return `rule_groups`, adding a group with one rule per stem count from `add_text_signals` if `stems` is non-empty."""
    return (
        {
            **rule_groups,
            "stems": [
                _abuse_rule(name.removeprefix("n_")) for name in STEM_COUNT_COLUMNS
            ],
        }
        if stems
        else rule_groups
    )


def score_quality(
    signals_df: DataFrame,
    rule_groups: Mapping[str, Sequence[LabelingRule]] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `quality_probability`, `objections` (failed rule names), `base_failed` and `kept` to `add_text_signals` output.

    Rule accuracies are estimated from all rows, including duplicates, and stay near their priors for small or empty
    inputs. The input is materialised once, so drop large unused columns first. The `min_probability` threshold is
    inclusive. Null and empty texts fail the base check.
    """
    passthrough = PassthroughColumns(signals_df, *SIGNALS)
    df = materialise(passthrough.rows)
    models = fit_label_models(df, rule_groups).values()
    failed_rule_exprs = (
        f"IF({rule.bad}, '{rule.name}', NULL)"
        for model in models
        for rule in model.rules
    )
    df = derive(
        df,
        quality_probability=" * ".join(model.posterior_sql for model in models),
        objections=f"array_compact(array({', '.join(failed_rule_exprs)}))",
        base_failed=BASE_FAILED_EXPR,
    )
    df = derive(
        df, kept=f"NOT base_failed AND quality_probability >= {min_probability}"
    )
    return passthrough.restore(
        df, "quality_probability", "objections", "base_failed", "kept"
    )


def filter_quality_documents(
    docs: DataFrame,
    rule_groups: Mapping[str, Sequence[LabelingRule]] = RULES,
    min_probability: float = 0.5,
    stems: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of `docs` that pass `score_quality` with `rule_groups` and `stems`, preserving the input schema."""
    passthrough = PassthroughColumns(docs, "text")
    scored = score_quality(
        add_text_signals(passthrough.rows, stems),
        with_stem_rules(rule_groups, stems),
        min_probability,
    )
    return passthrough.restore(scored.filter("kept"))
