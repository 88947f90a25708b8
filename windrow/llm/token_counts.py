"""Count tokens per text, for budgeting a training run and finding texts that exceed the context window.

Texts are split at boundaries that no token can span, the chunks are encoded in batches of similar byte size, and only
the counts are returned to Spark. Memory use therefore scales with the batch size rather than the longest text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from windrow.llm.batches import (
    sizes_to_offsets,
    split_ranges_by_size,
    to_byte_buffer,
    segment_sums,
    with_arrow_columns,
)
from windrow.llm.tokenizer_files import broadcast_tokenizer_file

# A single space or line feed between two words. SentencePiece represents a space as U+2581.
_SINGLE_SEPARATOR = re.compile(r"(?<=[^\s▁])[ \n](?=[^\s▁])")
_SEPARATOR_IN_TOKEN = re.compile(r"\S[ \n]")


class _Encoder(NamedTuple):
    """Tokenizer wrapper. `joined` holds the (character, following separator) pairs that occur inside any token."""

    lengths: Callable[[list[str]], list[int]]
    joined: frozenset[str]


def count_tokens(
    docs_df: DataFrame,
    tokenizer_file: str,
    piece_chars: int = 1024,
    batch_bytes: int = 1 << 18,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for `text`, using a SentencePiece `.model` or a tokenizers `.json` file.

    BOS, EOS and padding tokens are not counted, and nothing is truncated. Both counts are 0 for null or empty text.
    Texts longer than `piece_chars` are encoded in chunks with the same total; spans with no safe boundary are not split.
    """
    if not tokenizer_file.endswith((".model", ".json")):
        raise ValueError(f"{tokenizer_file} is neither a .model nor a .json tokenizer")
    tokenizer_broadcast = broadcast_tokenizer_file(docs_df.sparkSession, tokenizer_file)
    is_sentencepiece = tokenizer_file.endswith(".model")

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoder = _load_encoder(tokenizer_broadcast.value, is_sentencepiece)
        chunks_per_text = [
            list(split_at_token_boundaries(text or "", piece_chars, encoder.joined))
            for text in texts.to_pylist()
        ]
        overlaps = [[chunk[0] for chunk in chunks[1:]] for chunks in chunks_per_text]
        n_tokens = _count_tokens_per_group(
            encoder, chunks_per_text, batch_bytes
        ) - _count_tokens_per_group(encoder, overlaps, batch_bytes)
        return np.diff(to_byte_buffer(texts)[1]), n_tokens

    return with_arrow_columns(
        docs_df, ["text"], count_batch, "n_bytes long, n_tokens long"
    )


def split_at_token_boundaries(
    text: str, piece_chars: int, unsplittable_pairs: frozenset[str]
) -> Iterator[str]:
    """Split `text` after every `piece_chars` characters, just before the next separator that no token can span.

    Consecutive chunks overlap by one character. Any prefix the tokenizer adds at the start of its input attaches to
    that character, whose token count the caller then subtracts.
    """
    start, position = 0, piece_chars
    while separator := _SINGLE_SEPARATOR.search(text, position):
        boundary, position = separator.span()
        if text[boundary - 1 : boundary + 1] not in unsplittable_pairs:
            yield text[start:boundary]
            start = boundary - 1
            position = boundary + piece_chars
    yield text[start:]


def _count_tokens_per_group(
    encoder: _Encoder, groups: list[list[str]], batch_bytes: int
) -> np.ndarray:
    chunks = [chunk for group in groups for chunk in group]
    lengths = np.zeros(len(chunks), np.int64)
    for start, stop in split_ranges_by_size(
        [len(chunk.encode()) for chunk in chunks], batch_bytes
    ):
        lengths[start:stop] = encoder.lengths(chunks[start:stop])
    return segment_sums(lengths, sizes_to_offsets([len(group) for group in groups]))


@lru_cache(maxsize=2)
def _load_encoder(content: bytes, is_sentencepiece: bool) -> _Encoder:
    if is_sentencepiece:
        processor = SentencePieceProcessor(model_proto=content)
        tokens = [
            processor.id_to_piece(i).replace("▁", " ")
            for i in range(processor.get_piece_size())
        ]

        def encode(texts: list[str]) -> list:
            return processor.encode(texts, num_threads=1)

    else:
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokens = tokenizer.decode_batch(
            [[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False
        )

        def encode(texts: list[str]) -> list:
            return tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    unsplittable_pairs = frozenset(
        pair for token in tokens for pair in _SEPARATOR_IN_TOKEN.findall(token)
    )
    return _Encoder(
        lambda texts: [len(ids) for ids in encode(texts)], unsplittable_pairs
    )
