"""Perplexity scoring with a language model trained on the corpus, to separate fluent text from noise.

Training makes one pass over all texts, split into a few rounds. In each round, every shard runs gradient descent from
the same model, Spark tree-aggregates the updates, and the result is broadcast for the next round (McDonald et al.,
2010). The model (`maxent`) and the frequent-word vocabulary have a fixed size. The unbounded set of rare words stays in
a table.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from windrow.llm.batches import (
    TokenizedBatch,
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    with_arrow_columns,
)
from windrow.llm.columns import ROW_KEY_EXPRS, PassthroughColumns
from windrow.llm.maxent import END_SYMBOL, FeatureConfig, MaxEnt, WeightUpdate
from windrow.llm.word_counts import (
    WordCounts,
    Vocabulary,
    count_words,
    split_lowercase_words,
)
from windrow.operators.blocks import Columns, map_blocks, map_numbered_blocks
from windrow.operators.frames import derive, aggregate_by
from windrow.operators.lookup import attach
from windrow.runtime import materialise

# Symbol ids fit in two bytes: end-of-text, one id shared by all rare words, then the most frequent words by rank.
RARE, FIRST_WORD, N_SYMBOLS = 1, 2, 1 << 16

MIN_SHARDS = 4

# Each update is split into STRIPES ranges of weight rows, and a task merges one range from up to FAN_IN updates.
STRIPES, FAN_IN = 16, 64


@dataclass(frozen=True)
class WordModel:
    """A trained `model` with its training word `counts` and the broadcast vocabulary of `frequent` words."""

    counts: WordCounts
    frequent: Broadcast[Vocabulary]
    model: MaxEnt

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the log10 probability of the full `text`, and its per-token `perplexity`.

        Tokens are the lower-cased words plus an end-of-text token. Also add the token count `n_tokens`, the number
        seen in training `n_known`, the training set size `train_tokens`, and the unigram `base_score`, in which a token
        seen c times has probability (c + 1) / (`train_tokens` + distinct tokens + 1). Words outside the model's
        vocabulary share one output symbol, whose probability is split in the same proportions.

        A null or empty text has only the end-of-text token. Identical texts get the same score regardless of `doc_id`.
        Texts are scored in full and must fit in task memory. A model trained on no texts scores every text as 0.
        """
        passthrough = PassthroughColumns(docs, "doc_id", "text")
        keys = list(ROW_KEY_EXPRS)
        counts = self.counts
        keyed_df = derive(passthrough.rows, **ROW_KEY_EXPRS)
        vocab_bc = self.frequent
        model_bc = docs.sparkSession.sparkContext.broadcast(self.model)
        schema = "n_tokens long, n_known long, log_counts double, lift double, unlisted array<string>"
        sums_df = with_arrow_columns(
            keyed_df.select(*keys, "text"),
            ["text"],
            lambda texts: _sums(texts, vocab_bc, model_bc),
            schema,
        )
        sums_df = materialise(sums_df.drop("text").dropDuplicates(keys))
        rare_words_df = counts.lookup.attach(
            sums_df.selectExpr(*keys, "explode(unlisted) AS word")
        )
        totals_df = aggregate_by(
            sums_df.drop("unlisted").union(
                rare_words_df.selectExpr(*keys, "0L", "1L", "log10(n + 1)", "0D")
            ),
            keys,
            n_tokens="sum(n_tokens)",
            n_known="sum(n_known)",
            # Sum as decimals so that the result doesn't depend on row order.
            log_counts="double(sum(CAST(log_counts AS decimal(28, 14))))",
            lift="sum(lift)",
        )
        log_denominator = math.log10(counts.n_tokens + counts.n_distinct + 1)
        df = derive(
            attach(keyed_df, totals_df, keys),
            base_score=f"log_counts - n_tokens * {log_denominator}D",
        )
        df = derive(df, train_tokens=f"{counts.n_tokens}L", score="base_score + lift")
        df = derive(df, perplexity="pow(10, -score / n_tokens)")
        return passthrough.restore(
            df,
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "perplexity",
        )


def train_word_model(
    docs: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    n_rounds: int = 3,
    shard_tokens: int = 1 << 22,
    most_listed: int = 1 << 20,
) -> WordModel:
    """Train on the full `text` of every row, including duplicates. Null texts are treated as empty.

    Rows are hash-partitioned by `doc_id` and text into `n_rounds` rounds, and into shards of about `shard_tokens`
    tokens. The model is therefore independent of the cluster and of row order, unless some ids are null. Up to
    `most_listed` frequent words are broadcast.
    """
    df = PassthroughColumns(docs, "doc_id", "text").rows
    counts = count_words(df, most_listed)
    vocab_bc = docs.sparkSession.sparkContext.broadcast(counts.frequent)
    in_vocab_counts = (counts.frequent.counts[: N_SYMBOLS - FIRST_WORD] + 1).tolist()
    rare_count = (
        counts.n_tokens + counts.n_distinct - counts.n_texts - sum(in_vocab_counts)
    )
    model = MaxEnt.untrained(
        [counts.n_texts + 1, max(rare_count, 1), *in_vocab_counts], features
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        words = split_lowercase_words(texts)
        symbols, offsets = _encode_symbols(words, vocab_bc.value.find(words.vocabulary))
        return [to_binary_array(symbols.view(np.uint8), offsets * symbols.itemsize)]

    hashed_df = df.selectExpr(
        "xxhash64(doc_id, text, IF(doc_id IS NULL, monotonically_increasing_id(), 0)) lot",
        "text",
    )
    encoded_df = materialise(
        with_arrow_columns(hashed_df, ["text"], encode, "symbols binary").drop("text")
    )
    n_shards = max(-(-counts.n_tokens // (n_rounds * shard_tokens)), MIN_SHARDS)
    for round_index in range(n_rounds):
        model = _train_round(
            model, encoded_df.filter(f"pmod(lot, {n_rounds}) = {round_index}"), n_shards
        )
    return WordModel(counts, vocab_bc, model)


def _train_round(model: MaxEnt, encoded_df: DataFrame, n_shards: int) -> MaxEnt:
    """Run one training round. The driver collects only the merged update, which is no larger than the model."""
    model_bc = encoded_df.sparkSession.sparkContext.broadcast(model)
    stripe_bounds = np.arange(STRIPES + 1) * len(model.weights) // STRIPES

    def train_shard(_key: dict, texts: pa.Table) -> Iterator[Columns]:
        symbols, _ = to_byte_buffer(texts.sort_by("lot")["symbols"].combine_chunks())
        update = model_bc.value.descend(symbols.view(np.uint16))
        for stripe, (start, stop) in enumerate(
            pairwise(np.searchsorted(update.lines, stripe_bounds))
        ):
            yield {
                "stripe": [stripe],
                "update": [
                    pickle.dumps(WeightUpdate(*(field[start:stop] for field in update)))
                ],
            }

    def merge_updates(_key: dict, updates: pa.Table) -> Iterator[Columns]:
        yield {
            "update": [
                pickle.dumps(
                    model_bc.value.combine(
                        _deserialize_updates(updates.sort_by("shard"))
                    )
                )
            ]
        }

    sharded_df = derive(encoded_df, shard=f"pmod(xxhash64(lot), {n_shards})")
    updates_df = map_numbered_blocks(
        sharded_df, "shard", n_shards, train_shard, "stripe int, update binary"
    )
    while n_shards > 1:
        bundles_df = derive(updates_df, bundle=f"shard DIV {FAN_IN}")
        updates_df = map_blocks(
            bundles_df, ["stripe", "bundle"], merge_updates, "update binary"
        )
        updates_df = updates_df.withColumnRenamed("bundle", "shard")
        n_shards = -(-n_shards // FAN_IN)
    model = model.updated(_deserialize_updates(updates_df.toArrow()))
    model_bc.destroy()
    return model


def _deserialize_updates(updates: pa.Table) -> list[WeightUpdate]:
    return [pickle.loads(update.as_py()) for update in updates["update"]]


def _encode_symbols(
    words: TokenizedBatch, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbol ids of all texts and the offsets of each text."""
    symbol_ids = np.where(
        (ranks >= 0) & (ranks < N_SYMBOLS - FIRST_WORD), ranks + FIRST_WORD, RARE
    ).astype(np.uint16)
    return np.insert(
        symbol_ids.take(words.codes), words.offsets[1:], END_SYMBOL
    ), words.offsets + np.arange(len(words.offsets))


def _sums(
    texts: pa.Array, vocab_bc: Broadcast[Vocabulary], model_bc: Broadcast[MaxEnt]
) -> tuple:
    """Return per-text sums over broadcast-vocabulary words, the model's lift, and the other tokens to look up later."""
    words = split_lowercase_words(texts)
    ranks = vocab_bc.value.find(words.vocabulary)
    symbols, offsets = _encode_symbols(words, ranks)
    token_ids = np.insert(words.codes, words.offsets[1:], len(ranks))
    log_counts, in_vocab_ids = np.zeros(len(ranks) + 1), np.flatnonzero(ranks >= 0)
    log_counts[in_vocab_ids] = np.log10(
        vocab_bc.value.counts.take(ranks[in_vocab_ids]) + 1
    )
    log_counts = log_counts.take(token_ids)
    token_strings = pa.concat_arrays(
        [words.vocabulary.cast(pa.string()), pa.array([""])]
    )
    oov_offsets = sizes_to_offsets(log_counts == 0)[offsets]
    oov_tokens = pa.ListArray.from_arrays(
        oov_offsets.astype(np.int32), token_strings.take(token_ids[log_counts == 0])
    )
    totals = (
        np.add.reduceat(values, offsets[:-1])
        for values in (log_counts, model_bc.value.lifts(symbols))
    )
    return np.diff(offsets), np.diff(offsets - oov_offsets), *totals, oov_tokens
