"""Learn abusive word stems from labelled documents, for languages and slang that the built-in lists don't cover.

Labels are used only to select the stems. The quality rules that count them vote like any other rule, with weights
estimated from the unlabelled corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.columns import ascii_lower
from windrow.llm.tables import has_corpus_table, read_corpus_table
from windrow.llm.text_signals import ABUSIVE_WORDS, WORD_END_MARKER
from windrow.operators.frames import aggregate_by
from windrow.runtime import stored_meanwhile

STEM_LENGTHS = range(3, 9)

# A toxic text with this many selected stems is covered and no longer counts towards other candidates.
STEMS_PER_TEXT = 2

# Matches a word, excluding leading and trailing ASCII punctuation.
_STRIPPED_WORD_PATTERN = r"[^\s\p{Punct}](?:\S*[^\s\p{Punct}])?"


def learn_stems(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 8000,
    min_documents: int = 8,
    min_lift: float = 30.0,
    max_stems: int = 2000,
) -> list[str]:
    """Return word prefixes that distinguish documents labelled `toxic` = 1 from `toxic` = 0, most frequent first.

    A stem must be `min_lift` times as frequent in toxic texts as in harmless ones (whose counts are add-one smoothed),
    and occur in `min_documents` toxic texts not yet covered by more frequent stems. This stops near-duplicates of one
    toxic text from marking all its rare words as abusive. Words in the built-in lists are excluded. To bound the cost,
    the fit samples the `sample_size` labelled ids with the lowest hashes and considers the top `max_stems` candidates.

    Duplicate texts count once, as toxic if any copy is labelled toxic. Null labels, null texts and unknown ids are
    ignored. Texts are read in full and must fit in task memory. The result is empty unless both classes are present.
    """
    doc_labels_df = aggregate_by(
        labels.filter("toxic IS NOT NULL"), ["doc_id"], toxic="bool_or(boolean(toxic))"
    )
    sampled_labels_df = doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    labelled_df = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(F.broadcast(sampled_labels_df), "doc_id")
    )
    with stored_meanwhile(
        aggregate_by(labelled_df, ["text"], toxic="bool_or(toxic)")
    ) as sample_df:
        n_toxic, n_harmless = sample_df.selectExpr(
            "count_if(toxic)", "count_if(NOT toxic)"
        ).first()
        stems_df = sample_df.selectExpr(
            "toxic", f"explode({_distinct_stems_expr('text')}) AS stem"
        )
        counts_df = aggregate_by(
            stems_df,
            ["stem"],
            in_toxic="count_if(toxic)",
            in_harmless="count_if(NOT toxic)",
        )
        meets_min_lift = (
            f"in_toxic * {n_harmless + 1} >= {min_lift * n_toxic}D * (in_harmless + 1)"
        )
        candidates_df = counts_df.filter(
            f"in_toxic >= {min_documents} AND {meets_min_lift}"
        )
        candidates = [
            row.stem
            for row in candidates_df.orderBy(F.desc("in_toxic"), "stem").take(max_stems)
        ]
        if not candidates:
            return []
        toxic_stems_df = sample_df.filter("toxic").select(
            F.array_intersect(F.expr(_distinct_stems_expr("text")), F.lit(candidates))
        )
        return _greedy_set_cover(
            candidates, [set(row[0]) for row in toxic_stems_df.collect()], min_documents
        )


def learn_corpus_stems(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> list[str]:
    """Run `learn_stems` with the `labels` table in `data_dir`, or return an empty list if the table is missing."""
    if not has_corpus_table(spark, data_dir, "labels"):
        return []
    return learn_stems(
        docs, read_corpus_table(spark, data_dir, "labels", "doc_id", "toxic")
    )


def _greedy_set_cover(
    candidates: Sequence[str], stem_sets: list[set[str]], min_documents: int
) -> list[str]:
    """Greedily cover the texts, each given as its set of candidate stems. Skip stems that extend a selected one."""
    selected: list[str] = []
    for stem in candidates:
        is_redundant = stem.removesuffix(WORD_END_MARKER)[:-1].startswith(
            tuple(selected)
        )
        if (
            not is_redundant
            and sum(stem in stems for stems in stem_sets) >= min_documents
        ):
            selected.append(stem)
            stem_sets = [
                stems
                for stems in stem_sets
                if len(stems.intersection(selected)) < STEMS_PER_TEXT
            ]
    return selected


def _distinct_stems_expr(text_col: str) -> str:
    builtin_words = ", ".join(f"'{word}'" for word in chain(*ABUSIVE_WORDS.values()))
    words_expr = f"array_except(regexp_extract_all({ascii_lower(text_col)}, r'{_STRIPPED_WORD_PATTERN}', 0), array({builtin_words}))"
    stem_exprs = ", ".join(
        f"IF(length(word) > {n}, left(word, {n}), word || '{WORD_END_MARKER}')"
        for n in STEM_LENGTHS
    )
    return (
        f"array_distinct(flatten(transform({words_expr}, word -> array({stem_exprs}))))"
    )
