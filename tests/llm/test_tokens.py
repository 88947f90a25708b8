"""Test token counts and byte-pair encoding against reference tokenizer libraries run on unsplit texts."""

from __future__ import annotations

import json
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_column_by_doc_id,
    generate_text,
    collect_sorted_records,
    stored,
)
from windrow.llm import bpe, queries
from windrow.llm.batches import split_ranges_by_size
from windrow.llm.token_counts import count_tokens, split_at_token_boundaries
from windrow.llm.tokenizer_files import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    get_tokenizer_path,
)

TEXT_FRAGMENTS = [
    *"   \n\n\t\r\xa0\u3000\x85\x1f▁.;)'1aeÉΣ中🙂\u0301\u0338",
    "the",
    "'s",
    "ing",
    "<s>",
    "<|endoftext|>",
    "\r\n",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 30_000),
    *("".join(random.Random(i).choices(TEXT_FRAGMENTS, k=i % 60)) for i in range(3000)),
]
TEXTS += [
    " ".join(
        "".join(map(chr, random.Random(i).choices(range(0x41, 0x540), k=3)))
        for i in range(5000)
    )
]


def encode_with_reference_tokenizer(
    tokenizer_name: str, texts: list
) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if tokenizer_name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=get_tokenizer_path(tokenizer_name)
        ).encode(texts)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, ENCODING_TOKENIZER, "byte_bpe_50k.json"]
)
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, name):
    counts_df = count_tokens(
        create_documents_df(spark, TEXTS),
        get_tokenizer_path(name),
        piece_chars=1,
        batch_bytes=500,
    )
    assert collect_column_by_doc_id(counts_df, "n_tokens") == [
        len(ids) for ids in encode_with_reference_tokenizer(name, TEXTS)
    ]


def test_splits_overlap_by_one_character_and_preserve_tokens_containing_whitespace():
    assert list(
        split_at_token_boundaries("ab cd  ef gh\nij", 1, frozenset(["f "]))
    ) == ["ab", "b cd  ef gh", "h\nij"]
    assert (
        max(
            map(
                len, split_at_token_boundaries(generate_text(0, 5000), 100, frozenset())
            )
        )
        < 120
    )


@given(st.lists(st.integers(0, 50)), st.integers(1, 100))
def test_batches_cover_all_items_within_size_limit(sizes, limit):
    ranges = list(split_ranges_by_size(sizes, limit))
    assert [i for start, stop in ranges for i in range(start, stop)] == list(
        range(len(sizes))
    )
    assert all(
        start < stop and sum(sizes[start : stop - 1]) <= limit for start, stop in ranges
    )


def test_token_counts_report_matches_reference_tokenizer(spark, medium_dir):
    texts = [row["text"] for row in stored(medium_dir, "documents")]
    expected = [
        (len(text.encode()), len(ids), len(ids) > 4096)
        for text, ids in zip(
            texts, encode_with_reference_tokenizer(COUNTING_TOKENIZER, texts)
        )
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_records(queries.token_counts(spark, medium_dir))
    ] == expected


@given(st.lists(st.integers(0, 2), max_size=40), st.randoms())
def test_priority_queue_merges_match_naive_bpe(symbols, rng):
    pairs = [(a, b) for a in range(7) for b in range(7)]
    merges = {pair: (rank, 3 + rank) for rank, pair in enumerate(rng.sample(pairs, 25))}
    expected = list(symbols)
    while candidates := [
        (merges[pair], i)
        for i, pair in enumerate(zip(expected, expected[1:]))
        if pair in merges
    ]:
        (_, merged_id), i = min(candidates)
        expected[i : i + 2] = [merged_id]
    assert (
        bpe.MergeTable(
            [(*pair, merged_id) for pair, (_, merged_id) in merges.items()], 28
        ).apply(symbols)
        == expected
    )


@pytest.mark.parametrize("name", [ENCODING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_and_decoded_texts_match_reference_tokenizer(spark, name):
    path = get_tokenizer_path(name)
    expected = encode_with_reference_tokenizer(name, TEXTS)
    actual = collect_sorted_records(
        bpe.decode(bpe.encode(create_documents_df(spark, TEXTS), path), path)
    )
    assert [
        np.frombuffer(row["token_ids"], "<u4").tolist() for row in actual
    ] == expected
    decoded = [row["decoded"] for row in actual]
    assert decoded == Tokenizer.from_file(path).decode_batch(
        expected, skip_special_tokens=False
    )
    assert name == ENCODING_TOKENIZER or decoded == [text or "" for text in TEXTS]


def test_round_trip_report_matches_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(ENCODING_TOKENIZER))
    expected = [
        (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(tokenizer.decode(ids, False).encode()).hexdigest(),
        )
        for ids in encode_with_reference_tokenizer(
            ENCODING_TOKENIZER, [row["text"] for row in stored(small_dir, "documents")]
        )
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_records(queries.bpe_round_trip(spark, small_dir))
    ] == expected


def test_encode_rejects_unsupported_tokenizer_options(spark, tmp_path):
    spec = json.loads(Path(get_tokenizer_path(ENCODING_TOKENIZER)).read_bytes())
    spec["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(create_documents_df(spark, []), str(tmp_path / "other.json"))


def test_lru_cache_encodes_only_misses_and_oversized_chunks():
    def encode_chunk(chunk: bytes) -> bytes:
        encoded_chunks.append(chunk)
        return chunk.upper()

    cache = bpe.ChunkLRUCache(capacity=3)
    oversized_chunk = b"x" * (bpe.MAX_CACHED_CHUNK_BYTES + 1)
    batches = [b"a b c " + oversized_chunk, b"d a " + oversized_chunk, b"", b"c b a"]
    for batch, expected_misses in zip(
        batches, [b"a b c " + oversized_chunk, b"d " + oversized_chunk, b"", b"c"]
    ):
        encoded_chunks = []
        actual = cache.ids_of(pa.array(batch.split(), pa.large_binary()), encode_chunk)
        assert (
            actual.to_pylist() == batch.upper().split()
            and encoded_chunks == expected_misses.split()
        )
