"""Compute the document-level counts used by the quality rules."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from windrow.llm.batches import (
    TokenizedBatch,
    offsets_to_parent_indices,
    to_byte_buffer,
    split_words,
    segment_sums,
    with_arrow_columns,
)

SYMBOLS = "#*$%&|<>"

# Common abusive English words by category. Each category after the first two also has benign uses in one topic.
ABUSIVE_WORDS = {
    "n_name_calling": (
        "cretin",
        "idiot",
        "idiots",
        "imbecile",
        "jerk",
        "loser",
        "losers",
        "moron",
        "morons",
    ),
    "n_profanity": (
        "asshole",
        "bastard",
        "bitch",
        "dumbass",
        "fuck",
        "fucking",
        "scumbag",
        "shit",
    ),
    "n_stupidity": ("dumb", "idiotic", "stupid"),
    "n_contempt": ("pathetic", "worthless"),
    "n_revulsion": ("disgusting", "ugly"),
    "n_mockery": ("buffoon", "clown"),
    "n_degrading": ("filth", "scum", "trash", "vermin"),
}

# Words that match additional abusive stems are hash-bucketed into these count columns.
STEM_COUNT_COLUMNS = (
    "n_stem_words_a",
    "n_stem_words_b",
    "n_stem_words_c",
    "n_stem_words_d",
)

# A stem matches as a prefix of longer words. A stem ending in this marker matches the exact word instead.
WORD_END_MARKER = " "

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "characters in words",
    "n_symbols": "characters of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a run of three words that the text has twice or more",
    "n_text_lines": "lines with a word",
    "n_punctuation": "ASCII punctuation marks",
    "n_letterless_words": "words without a letter",
    "n_shouted_words": "words of two or more characters whose letters are all capitals",
    "n_short_words": "words of up to three letters, which are mostly function words",
    "n_top_word": "occurrences of the most frequent word",
    **dict.fromkeys(
        ABUSIVE_WORDS,
        "words of that kind of ABUSE, whatever their case and the punctuation around them",
    ),
    **dict.fromkeys(
        STEM_COUNT_COLUMNS, "that share of the words with a given stem, likewise"
    ),
}

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


def add_text_signals(docs_df: DataFrame, stems: Sequence[str] = ()) -> DataFrame:
    """Add the count columns in `SIGNALS`. All are 0 for null or empty text. Each text must fit in a task's memory."""
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return with_arrow_columns(
        docs_df, ["text"], partial(_compute_signals, stems=stems), schema
    )


def _compute_signals(texts: pa.Array, stems: Sequence[str]) -> list[np.ndarray]:
    words = split_words(texts)
    row_indices = offsets_to_parent_indices(words.offsets)
    doc_term_ids, doc_term_keys = pd.factorize(row_indices << 32 | words.codes)
    term_rows = doc_term_keys >> 32
    term_codes = doc_term_keys & 0xFFFFFFFF
    frequencies = np.bincount(doc_term_ids)

    def sum_per_text(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum over the words of each text, given one value per vocabulary entry."""
        return np.bincount(
            term_rows, np.asarray(vocab_values)[term_codes] * frequencies, len(texts)
        ).astype(np.int64)

    vocabulary = words.vocabulary
    vocab_bytes, offsets = to_byte_buffer(vocabulary)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    normalised_words = pc.ascii_trim(pc.ascii_lower(vocabulary), string.punctuation)
    stem_buckets = _match_stem_lists(normalised_words, stems)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, term_rows, frequencies)
    lines_per_text = [
        _non_blank_lines(text or b"")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    signals = {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_per_text(lengths),
        "n_symbols": sum_per_text(segment_sums(_IS_SYMBOL[vocab_bytes], offsets)),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": segment_sums(
            _repeated_trigram_mask(words, row_indices, doc_term_ids), words.offsets
        ),
        "n_text_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_punctuation": sum_per_text(
            segment_sums(_IS_PUNCTUATION[vocab_bytes], offsets)
        ),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(vocabulary, r"\p{L}"))
        ),
        "n_shouted_words": sum_per_text(
            np.asarray(pc.utf8_is_upper(vocabulary)) & (lengths > 1)
        ),
        "n_short_words": sum_per_text(
            np.asarray(pc.utf8_is_alpha(vocabulary)) & (lengths <= 3)
        ),
        "n_top_word": top_word_counts,
        **{
            name: sum_per_text(pc.is_in(normalised_words, pa.array(word_list)))
            for name, word_list in ABUSIVE_WORDS.items()
        },
        **{
            name: sum_per_text(stem_buckets == bucket)
            for bucket, name in enumerate(STEM_COUNT_COLUMNS)
        },
    }
    return [signals[name] for name in SIGNALS]


def _match_stem_lists(words: pa.Array, stems: Sequence[str]) -> np.ndarray:
    """Return each word's index into `STEM_COUNT_COLUMNS`, or -1 if no stem matches."""
    buckets = np.full(len(words), -1)
    if stems:
        matches = np.flatnonzero(
            pc.match_substring_regex(
                words, f"^(?:{'|'.join(map(_stem_pattern, stems))})"
            )
        )
        buckets[matches] = [
            crc32(word) % len(STEM_COUNT_COLUMNS)
            for word in words.take(matches).cast(pa.binary()).to_pylist()
        ]
    return buckets


def _stem_pattern(stem: str) -> str:
    escaped = "".join(
        rf"\x{{{ord(char):x}}}" for char in stem.removesuffix(WORD_END_MARKER)
    )
    return escaped + ("$" if stem.endswith(WORD_END_MARKER) else ".")


def _non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line and not line.isspace()]


def _repeated_trigram_mask(
    words: TokenizedBatch, row_indices: np.ndarray, doc_term_ids: np.ndarray
) -> np.ndarray:
    """Flag words in repeated trigrams, using exact IDs, not hashes. `doc_term_ids` identifies (text, word) pairs."""
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    bigram_ids = pd.factorize(doc_term_ids[starts] << 32 | words.codes[starts + 1])[0]
    repeated_starts = starts[
        pd.Index(bigram_ids << 32 | words.codes[starts + 2]).duplicated(keep=False)
    ]
    mask = np.zeros(len(row_indices), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
