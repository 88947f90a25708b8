"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task counts n-grams per language, Spark sums the partial counts, and the log-probability matrix is broadcast. Its
size is languages times buckets, regardless of corpus size. Each batch of texts is scored as a sparse count matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from windrow.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_ranges_by_size,
    with_arrow_columns,
)
from windrow.llm.columns import PassthroughColumns
from windrow.operators.frames import aggregate_by
from windrow.runtime import materialise, ship_package

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BATCH_CHARS = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGramHasher:
    """Hashes the character n-grams (lengths 1 to `longest`) of lower-cased, space-padded text to `bits` bits."""

    longest: int = 3
    bits: int = 16

    def counts(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded-size chunks of (text, bucket, count) COO entries that sum to the sparse count matrix."""
        rows, chunks = [], []
        for row, text in enumerate(texts.to_numpy(zero_copy_only=False)):
            padded = f" {text.lower()} " if text else ""
            for start in range(0, len(padded), _BATCH_CHARS):
                rows.append(row)
                chunks.append(padded[start : start + _BATCH_CHARS + self.longest - 1])
        for start, stop in split_ranges_by_size(
            [len(chunk) for chunk in chunks], _BATCH_CHARS
        ):
            cells, counts = np.unique(
                self._cells(chunks[start:stop]), return_counts=True
            )
            yield np.array(rows[start:stop])[cells >> self.bits], cells & (
                1 << self.bits
            ) - 1, counts

    def _cells(self, chunks: list[str]) -> np.ndarray:
        """Return a bit-packed (chunk, bucket) per n-gram. N-grams starting in an overlap belong to the next chunk."""
        code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
        offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
        chunk_ids = offsets_to_parent_indices(offsets)
        is_before_overlap = (
            np.arange(len(code_points)) - offsets[chunk_ids] < _BATCH_CHARS
        )
        high_bits = (chunk_ids << self.bits).astype(
            np.min_scalar_type(len(chunks) << self.bits)
        )
        hashes = np.ones(len(code_points), np.uint32)
        cells = []
        for shift in range(min(self.longest, len(code_points))):
            size = len(code_points) - shift
            hashes = (
                hashes[:size] ^ hashes[:size] >> 15 ^ code_points[shift:]
            ) * _HASH_MULTIPLIER
            is_valid = is_before_overlap[:size] & (
                high_bits[:size] == high_bits[shift:]
            )
            cells.append((high_bits[:size] | hashes >> 32 - self.bits)[is_valid])
        return np.concatenate(cells)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `log_probabilities` has one row per entry of `languages` and one column per bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: NGramHasher

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most probable language of the full `text`, and `score`, its posterior probability.

        Ties go to the first language in sort order. Null texts and texts without letters get `und` with a score of 0,
        as do all texts if the model has no languages.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        return with_arrow_columns(
            docs,
            ["text"],
            lambda texts: model_bc.value.predict(texts),
            "lang_pred string, score double",
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text in a batch."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for rows, buckets, counts in self.ngrams.counts(texts):
            for score, weights in zip(scores, self.log_probabilities):
                score += np.bincount(rows, weights[buckets] * counts, len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions = np.array(self.languages, object)[scores.argmax(axis=0)]
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def train_language_model(
    labelled_df: DataFrame, hasher: NGramHasher = NGramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on all rows with non-null `text` and `lang`. Raise ValueError for more than `MAX_LANGUAGES` languages."""
    ship_package(labelled_df.sparkSession)
    train_df = (
        PassthroughColumns(labelled_df, "text", "lang")
        .rows.select("text", "lang")
        .dropna()
    )
    n_buckets = 1 << hasher.bits

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Accumulate one count vector per language, with the document count as its last element."""
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                total = totals.setdefault(language, np.zeros(n_buckets + 1, np.int64))
                _check_language_count(len(totals))
                total[-1] += len(texts)
                for _, buckets, counts in hasher.counts(texts):
                    np.add.at(total, buckets, counts)
        for language, total in totals.items():
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "n": total[nonzero],
                }
            )

    partial_counts_df = train_df.mapInArrow(
        count_partition_ngrams, "lang string, bucket long, n long"
    )
    totals_df = materialise(
        aggregate_by(partial_counts_df, ["lang", "bucket"], n="sum(n)")
    )
    language_rows = (
        totals_df.filter(f"bucket = {n_buckets}").select("lang").take(MAX_LANGUAGES + 1)
    )
    _check_language_count(len(language_rows))
    languages = tuple(sorted(row.lang for row in language_rows))
    totals_table = totals_df.toArrow()
    counts = np.zeros((len(languages), n_buckets + 1))
    rows = pc.index_in(
        totals_table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[rows, totals_table["bucket"].to_numpy()] = totals_table["n"].to_numpy()
    doc_counts = counts[:, -1]
    smoothed = counts[:, :-1] + smoothing
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities, hasher
    )


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
