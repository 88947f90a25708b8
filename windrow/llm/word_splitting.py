"""Text normalisation and pre-tokenization for byte-pair encoding, using the tokenizer's own configuration.

The normaliser and pre-tokenizer are slow, so they are probed to derive two fast paths: safe boundaries for splitting
text into cacheable chunks, and a character translation table for simple words.
"""

from __future__ import annotations

import json
import re
import string

import numpy as np
from tokenizers import Tokenizer

from windrow.llm.batches import IS_NON_WHITESPACE

# Text may be split before these characters, provided the pre-tokenizer also starts a new word there.
_GAPS, _PUNCTUATION = " \n", "!#$%&)*,.:;?"
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# The Latin, Greek and Cyrillic letters, no two of which Unicode normalisation ever combines.
_SIMPLE_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


class WordSplitter:
    """Splits text using the normaliser and pre-tokenizer from a parsed tokenizers `.json` file."""

    def __init__(self, spec: dict):
        empty_vocab_spec = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_vocab_spec))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_chars = "".join(token["content"] for token in spec["added_tokens"])
        self._cuts_at_gap = self._safe_cuts(
            set(_GAPS) - set(special_chars), after="a1."
        )
        self._cuts_at_mark = self._safe_cuts(
            set(_PUNCTUATION) - set(special_chars), after="a"
        )

        probes = {letter: self._by_rules(f"a{letter}a") for letter in _SIMPLE_LETTERS}
        letter_map = {
            letter: words[0][1:-1]
            for letter, words in probes.items()
            if len(words) == 1 and words[0][0] == "a"
        }
        whitespace_map = {
            char: words[0][:-1]
            for char in _GAPS
            if len(words := self._by_rules(f"{char}a")) == 1
        }
        self._spelling = str.maketrans(letter_map | whitespace_map)
        self._plain_word = re.compile(
            f"(?:{'|'.join(whitespace_map)})?[{''.join(letter_map)}]+"
            if letter_map
            else "(?!)"
        )

    def words(self, text: str) -> list[str]:
        """Split text that contains no special tokens into normalised words in the vocabulary's alphabet."""
        return (
            [text.translate(self._spelling)]
            if self._plain_word.fullmatch(text)
            else self._by_rules(text)
        )

    def chunk_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets at which to split UTF-8 bytes into chunks.

        Boundaries fall between texts, between a letter and punctuation, and before a single space or newline.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_ASCII_LETTER[data[:-1]] & self._cuts_at_mark[data[1:]]
        space_offsets = np.flatnonzero(self._cuts_at_gap[data[1:-1]]) + 1
        before = data[space_offsets - 1]
        after = data[space_offsets + 1]
        # Requiring an ASCII neighbour avoids splitting inside a run of multi-byte Unicode whitespace.
        is_boundary[space_offsets] = (
            IS_NON_WHITESPACE[before]
            & IS_NON_WHITESPACE[after]
            & (np.minimum(before, after) < 0x80)
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _safe_cuts(self, delimiters: set[str], after: str) -> np.ndarray:
        """Return a byte-indexed mask of the `delimiters` that start a new word after every character in `after`."""
        split = self._by_rules
        safe = [
            char
            for char in delimiters
            if all(split(f"{a}{char}b") == split(a) + split(f"{char}b") for a in after)
        ]
        return np.isin(np.arange(256), list(map(ord, safe)))

    def _by_rules(self, text: str) -> list[str]:
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]
