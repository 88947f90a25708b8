"""Byte-pair encoding (BPE) and decoding using a `tokenizers` JSON vocabulary file.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training data loaders read.
Normalisation and pre-tokenization follow the rules in the tokenizer file; merging and decoding are implemented here.
Each distinct word is encoded once per batch, and a bounded LRU cache reuses frequent words across batches.
"""

from __future__ import annotations

import json
import pickle
import re
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from windrow.llm.batches import to_binary_array, to_byte_buffer, with_arrow_columns
from windrow.llm.tokenizer_files import read_tokenizer_file
from windrow.llm.word_splitting import WordSplitter

CHUNK_CACHE_SIZE = 300_000
MAX_CACHED_CHUNK_BYTES = 48

_TOMBSTONE = -1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def encode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize `text` without truncation and add `token_ids` and `n_tokens`. Null and empty texts yield no tokens.

    No special tokens are added, but any that appear in a text map to their ids. Each text must fit in a task's memory.
    """
    vocab_broadcast = _validate_and_broadcast_vocabulary(df, tokenizer_file)
    schema = "token_ids binary, n_tokens long"
    return with_arrow_columns(
        df,
        ["text"],
        lambda texts: _load_codec(vocab_broadcast.value).encode(texts),
        schema,
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, keeping special tokens. Null decodes to an empty string.

    An out-of-vocabulary id fails the job, since it means the ids were produced with a different vocabulary.
    """
    vocab_broadcast = _validate_and_broadcast_vocabulary(df, tokenizer_file)
    return with_arrow_columns(
        df,
        ["token_ids"],
        lambda ids: [_load_codec(vocab_broadcast.value).decode(ids)],
        "decoded string",
    )


def round_trip(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run `encode` and `decode` in a single pass to show each text as a model would receive it."""
    vocab_broadcast = _validate_and_broadcast_vocabulary(df, tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> tuple:
        codec = _load_codec(vocab_broadcast.value)
        token_ids, n_tokens = codec.encode(texts)
        return token_ids, n_tokens, codec.decode(token_ids)

    return with_arrow_columns(
        df,
        ["text"],
        encode_and_decode,
        "token_ids binary, n_tokens long, decoded string",
    )


class MergeTable:
    """BPE merge rules, built from (left, right, merged) id triples in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_ids: int):
        self._merged = [merged for _, _, merged in merges]
        # The extra last entry is for `_TOMBSTONE`, which also serves as the sentinel at both ends of a word.
        self._ranks: list[dict[int, int]] = [{} for _ in range(n_ids + 1)]
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank << _POSITION_BITS

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge adjacent symbols, lowest rank first and leftmost on ties.

        The symbols form a doubly linked list. Each heap entry packs a pair's rank into the high bits and its position
        into the low bits. Entries invalidated by a neighbouring merge stay in the heap and are skipped when popped.
        """
        ranks, n_symbols = self._ranks, len(symbols)
        symbols = [*symbols, _TOMBSTONE]
        next_index = [*range(1, n_symbols + 2)]
        prev_index = [*range(-1, n_symbols)]
        heap = [
            rank + i
            for i in range(n_symbols - 1)
            if (rank := ranks[symbols[i]].get(symbols[i + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            right = next_index[left]
            if ranks[symbols[left]].get(symbols[right]) != entry - left:
                continue
            merged = symbols[left] = self._merged[entry >> _POSITION_BITS]
            symbols[right] = _TOMBSTONE
            prev_pos = prev_index[left]
            next_pos = next_index[right]
            next_index[left], prev_index[next_pos] = next_pos, left
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank + prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank + left)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class ChunkLRUCache:
    """LRU cache of packed ids for up to `capacity` short chunks. Arrow arrays are far smaller than Python objects."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._chunks = self._ids = pa.array([], pa.large_binary())

    def ids_of(
        self, chunks: pa.Array, encode_chunk: Callable[[bytes], bytes]
    ) -> pa.Array:
        """Return the packed ids for an array of distinct chunks, encoding only the cache misses."""
        positions = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        is_miss = np.ones(len(chunks), bool)
        hit_indices = np.flatnonzero(positions >= 0)
        is_unused = positions < 0
        is_miss[positions[hit_indices]] = False
        new_ids = [
            encode_chunk(chunk)
            for chunk in chunks.filter(is_miss).to_numpy(zero_copy_only=False)
        ]
        unordered_ids = pa.concat_arrays(
            [self._ids.take(hit_indices), pa.array(new_ids, pa.large_binary())]
        )
        ids = unordered_ids.take(
            np.argsort(
                np.concatenate([positions[hit_indices], np.flatnonzero(is_miss)])
            )
        )

        is_cacheable = pc.binary_length(chunks).to_numpy() <= MAX_CACHED_CHUNK_BYTES
        self._chunks = pa.concat_arrays(
            [chunks.filter(is_cacheable), self._chunks.filter(is_unused)]
        )[: self._capacity]
        self._ids = pa.concat_arrays(
            [ids.filter(is_cacheable), self._ids.filter(is_unused)]
        )[: self._capacity]
        return ids


class _Vocabulary(NamedTuple):
    """The tokenizer data that tasks need. Parsing the JSON on executors would add tens of megabytes to each worker.

    `rules` is the tokenizer spec without its model, `letters` maps base symbols to ids, and `strings` holds the bytes
    for each id.
    """

    rules: dict
    word_end: str
    letters: dict[str, int]
    merges: list[tuple[int, int, int]]
    strings: pa.Array

    @classmethod
    def of(cls, spec: dict) -> _Vocabulary:
        token_to_id = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        base_symbols = {
            token: i
            for token, i in token_to_id.items()
            if len(token.removesuffix(word_suffix)) <= 1
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        return cls(
            spec | {"model": None},
            word_suffix,
            base_symbols,
            merges,
            _vocabulary_strings(spec),
        )


class _Codec:
    """Encodes and decodes Arrow arrays with a single vocabulary."""

    def __init__(self, vocabulary: _Vocabulary):
        rules, self._word_end, self._letters, merges, self._strings = vocabulary
        self._merges = MergeTable(merges, len(self._strings))
        self._special = {
            token["content"]: token["id"] for token in rules["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._is_byte_level = rules["decoder"] is not None
        self._splitter = WordSplitter(rules)
        self._recent = ChunkLRUCache(CHUNK_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the packed token ids and the token count for each text."""
        data, text_offsets = to_byte_buffer(texts)
        chunk_boundaries = self._splitter.chunk_offsets(data, text_offsets)
        chunks = to_binary_array(data, chunk_boundaries).dictionary_encode()
        packed_ids = self._recent.ids_of(chunks.dictionary, self._encode_chunk)
        ids, chunk_offsets = to_byte_buffer(packed_ids.take(chunks.indices))
        offsets = chunk_offsets[np.searchsorted(chunk_boundaries, text_offsets)]
        return to_binary_array(ids, offsets), np.diff(offsets) // 4

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode packed ids by joining their tokens: directly for byte-level vocabularies, otherwise with spaces."""
        data, offsets = to_byte_buffer(token_ids)
        tokens = pa.LargeListArray.from_arrays(
            offsets // 4, self._strings.take(data.view("<u4"))
        )
        joined = pc.binary_join(
            tokens, pa.scalar(b"" if self._is_byte_level else b" ", pa.large_binary())
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = []
        for i, part in enumerate(self._special_pattern.split(chunk.decode())):
            if i % 2:
                ids.append(self._special[part])
                continue
            for word in self._splitter.words(part):
                symbols = [
                    *map(self._letters.get, word[:-1]),
                    self._letters.get(word[-1] + self._word_end),
                ]
                ids += self._merges.apply(
                    [symbol for symbol in symbols if symbol is not None]
                )
        return struct.pack(f"<{len(ids)}I", *ids)


def _vocabulary_strings(spec: dict) -> pa.Array:
    # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest, in order, to U+0100 onwards.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    id_to_bytes = {
        i: (
            token.translate(codepoint_to_byte).encode("latin-1")
            if spec["decoder"]
            else token.encode()
        )
        for token, i in spec["model"]["vocab"].items()
        if token not in special_tokens
    }
    id_to_bytes.update({i: token.encode() for token, i in special_tokens.items()})
    return pa.array(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> _Codec:
    return _Codec(pickle.loads(content))


def _validate_and_broadcast_vocabulary(df: DataFrame, path: str) -> Broadcast[bytes]:
    """Broadcast the vocabulary, raising ValueError for options that would make the ids differ from `tokenizers`."""
    spec = json.loads(read_tokenizer_file(path))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    unsupported = [name for name in model_options if model.get(name)]
    unsupported += [
        name
        for name in token_options
        if any(token[name] for token in spec["added_tokens"])
    ]
    if model.get("type", "BPE") != "BPE":
        unsupported.append(model["type"])
    if steps[-1].get("type") != "ByteLevel":
        unsupported.append("this pre-tokenizer")
    if spec["decoder"] and (spec["decoder"]["type"] != "ByteLevel"):
        unsupported.append("this decoder")
    if unsupported:
        raise ValueError(
            f"{path} is not supported, as it uses {', '.join(unsupported)}"
        )
    return df.sparkSession.sparkContext.broadcast(pickle.dumps(_Vocabulary.of(spec)))
