"""Compute exact word counts for a corpus and build a vocabulary of frequent words for lookups within tasks.

Words are split on ASCII whitespace, with A to Z lowercased. The end of each text is counted as an empty-string token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from windrow.llm.batches import (
    BATCH_BYTES,
    TokenizedBatch,
    split_ranges_by_size,
    to_byte_buffer,
    split_words,
)
from windrow.operators.frames import derive, aggregate_by
from windrow.operators.hashing import splitmix64
from windrow.operators.lookup import LookupTable
from windrow.runtime import ship_package

MAX_VOCAB_WORD_LENGTH = 64

# A task buffers per-batch counts and flushes their totals once the buffered words exceed this size.
_MAX_BUFFER_BYTES = 16 << 20

# One random value per (position in word, byte value) pair.
_TABULATION_HASH_TABLE = splitmix64(np.arange(MAX_VOCAB_WORD_LENGTH << 8))


def split_lowercase_words(texts: pa.Array) -> TokenizedBatch:
    """Split a batch of texts into ASCII-lowercased words, without end-of-text tokens."""
    return split_words(pc.ascii_lower(texts))


@dataclass(frozen=True)
class Vocabulary:
    """`words` is ordered by descending count, then alphabetically. `ranks` maps the sorted `hashes` to word indices."""

    words: pa.Array
    counts: np.ndarray
    hashes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, word_counts: pa.Table) -> Vocabulary:
        """Build a vocabulary from a table of distinct, non-empty `word` values and their counts `n`."""
        word_counts = word_counts.sort_by([("n", "descending"), ("word", "ascending")])
        words = word_counts["word"].cast(pa.large_string()).combine_chunks()
        hashes, ranks = np.unique(_hash_words(words), return_index=True)
        return cls(words, word_counts["n"].to_numpy(), hashes, ranks.astype(np.int32))

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's rank, or -1. Hash matches are verified by comparison, so there are no false positives."""
        if not len(self.words):
            return np.full(len(words), -1)
        hashes = _hash_words(words)
        ranks = np.empty(len(words), np.intp)
        order = np.argsort(hashes)
        ranks[order] = self.ranks.take(
            np.searchsorted(self.hashes, hashes[order]), mode="clip"
        )
        return np.where(
            pc.equal(self.words.take(ranks), words).to_numpy(zero_copy_only=False),
            ranks,
            -1,
        )


@dataclass(frozen=True)
class WordCounts:
    """A lookup table of the count `n` per `word`, the `frequent` vocabulary, and totals including end-of-text tokens."""

    lookup: LookupTable
    frequent: Vocabulary
    n_tokens: int
    n_distinct: int
    n_texts: int


def count_words(texts_df: DataFrame, max_vocab_size: int) -> WordCounts:
    """Count all words in `text` and build a vocabulary with the lowest count threshold that fits `max_vocab_size`."""
    ship_package(texts_df.sparkSession)
    partial_counts_df = texts_df.select("text").mapInArrow(
        _partial_counts, "word string, n long"
    )
    lookup = LookupTable(
        aggregate_by(partial_counts_df, ["word"], n="sum(n)"), ["word"]
    )
    # Eight log-scale bins per doubling of the count give fewer than 512 bins in total.
    binned_df = derive(lookup.table, level="int(8 * log2(n))")
    total_exprs = {
        "n_tokens": "sum(n)",
        "n_distinct": "count(*)",
        "n_texts": "sum(IF(word = '', n, 0))",
    }
    histogram = (
        aggregate_by(binned_df, ["level"], **total_exprs)
        .toArrow()
        .sort_by([("level", "descending")])
    )
    cutoff_level = (
        histogram["level"]
        .to_numpy()[histogram["n_distinct"].to_numpy().cumsum() > max_vocab_size]
        .max(initial=-1)
    )
    vocab_df = binned_df.filter(
        f"level > {cutoff_level} AND octet_length(word) BETWEEN 1 AND {MAX_VOCAB_WORD_LENGTH}"
    )
    totals = {name: int(histogram[name].to_numpy().sum()) for name in total_exprs}
    return WordCounts(lookup, Vocabulary.of(vocab_df.drop("level").toArrow()), **totals)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts = [], []

    def aggregate_buffer() -> pa.RecordBatch:
        encoded = pa.concat_arrays(words).dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts)).astype(
            np.int64
        )
        return pa.record_batch(
            {"word": encoded.dictionary.cast(pa.string()), "n": totals}
        )

    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), BATCH_BYTES
        ):
            tokenized = split_lowercase_words(batch["text"][start:stop])
            words += [tokenized.vocabulary, pa.array([""], pa.large_string())]
            counts += [np.bincount(tokenized.codes), [stop - start]]
            if sum(chunk.nbytes for chunk in words) > _MAX_BUFFER_BYTES:
                yield aggregate_buffer()
                words, counts = [], []
    if words:
        yield aggregate_buffer()


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(words)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), MAX_VOCAB_WORD_LENGTH).astype(np.uint8)
    length_order = np.argsort(lengths, kind="stable")
    starts = starts[length_order]
    sums = np.zeros(len(words), np.uint64)
    for position, n_shorter in enumerate(np.bincount(lengths).cumsum()[:-1]):
        sums[n_shorter:] += _TABULATION_HASH_TABLE[position << 8 :].take(
            data[position:].take(starts[n_shorter:])
        )
    hashes = np.empty_like(sums)
    hashes[length_order] = sums
    return hashes
