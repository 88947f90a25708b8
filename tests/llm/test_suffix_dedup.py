"""Test the suffix sorter against the built-in sort, and passage deduplication against brute-force window counts."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_column_by_doc_id,
    generate_text,
    collect_sorted_records,
    stored,
)
from windrow.llm import queries
from windrow.llm.batches import to_byte_buffer
from windrow.llm.difference_cover import COVER, PERIOD, SuffixSorter
from windrow.llm.suffix_buckets import compute_suffix_runs
from windrow.llm.suffix_dedup import remove_repeated_passages
from windrow.llm.suffix_search import BYTES, WORDS, SuffixSearch
from windrow.runtime import BROADCAST_BYTES_KEY, ship_package


def brute_force_remove_duplicates(texts: list, width: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes of each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + width]
        for content in contents
        for i in range(len(content) - width + 1)
    )
    results = []
    for content in contents:
        removal_mask = bytearray(len(content))
        for i in range(len(content) - width + 1):
            if window_counts[content[i : i + width]] > 1:
                removal_mask[i : i + width] = b"x" * width
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(content, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def brute_force_shared_positions(texts: list, n_words: int) -> list[list[int]]:
    """Return, for each text, the word positions covered by an n-gram of `n_words` words that another text shares."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    ngrams_per_doc = [
        [words[i : i + n_words] for i in range(len(words) - n_words + 1)]
        for words in tokenized
    ]
    doc_freq = Counter(ngram for ngrams in ngrams_per_doc for ngram in set(ngrams))
    starts_per_doc = (
        [i for i, ngram in enumerate(ngrams) if doc_freq[ngram] > 1]
        for ngrams in ngrams_per_doc
    )
    return [
        sorted({i + k for i in starts for k in range(n_words)})
        for starts in starts_per_doc
    ]


def generate_text_from_excerpts(seed: int, source: str, width: int) -> str:
    """Concatenate random excerpts of roughly `width` characters from `source`, separated by short filler text."""
    rng = random.Random(seed)
    starts = [rng.randrange(len(source)) for _ in range(3)]
    return "".join(
        source[i : i + rng.randint(width - 20, 2 * width)]
        + generate_text(seed + i, i % 4)
        for i in starts
    )


def test_difference_cover_generates_every_residue():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("depth", [64, 95, 130, 400])
def test_sorts_suffixes_lexicographically_within_buckets(depth):
    rng = np.random.default_rng(depth)
    data = np.concatenate(
        [np.tile(rng.choice([0, 97, 255], size), 3000 // size) for size in (1, 7, 501)]
    )
    data[rng.integers(len(data), size=12)] = 98
    content = data.astype(np.uint8).tobytes()
    suffixes = np.arange(len(content) - depth + 1)
    buckets = rng.integers(3, size=len(suffixes))
    order, ties = SuffixSorter(np.frombuffer(content, np.uint8), depth).sort(
        suffixes, buckets
    )
    sort_keys = [(buckets[i], content[i : i + depth]) for i in order]
    assert sorted(order) == list(suffixes) and sort_keys == sorted(sort_keys)
    assert ties.tolist() == [a == b for a, b in zip([None, *sort_keys], sort_keys)]


@pytest.mark.parametrize("anchors", [1, 3, 48])
def test_each_suffix_is_assigned_once_and_equal_prefixes_share_a_bucket(anchors):
    content = (generate_text(0, 7000) + "ho " * 200 + generate_text(0, 7000)).encode()
    runs = compute_suffix_runs(*to_byte_buffer(pa.array([content])), 64, anchors)
    buckets = np.repeat(runs.bucket, runs.suffixes * runs.times)
    assert (
        len(buckets) == len(content) - 63
        and (np.diff(runs.start) == (runs.suffixes * runs.times)[:-1]).all()
    )
    bucket_by_prefix = {}
    assert all(
        bucket_by_prefix.setdefault(content[i : i + 64], bucket) == bucket
        for i, bucket in enumerate(buckets)
    )


def test_runs_are_independent_of_other_texts_in_batch():
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 9000),
        *(generate_text(i, 7 * i) for i in range(60)),
        "x" * 64,
        "x" * 63,
        "x" * 65,
    ]
    batch_runs = np.array(compute_suffix_runs(*to_byte_buffer(pa.array(texts)), 64, 48))
    for index, text in enumerate(texts):
        single_text_runs = np.array(
            compute_suffix_runs(*to_byte_buffer(pa.array([text], "string")), 64, 48)
        )
        np.testing.assert_array_equal(
            batch_runs[1:, batch_runs[0] == index], single_text_runs[1:]
        )


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    passage = re.sub("[^a-z]", "_", generate_text(0, 400))
    texts = [
        f"1{passage[:400]}2",
        f"3{passage[:400]}",
        f"4{passage[500:899]}5",
        f"6{passage[500:899]}7",
    ]
    texts += [
        passage[1000:1300],
        passage[1300:1600],
        passage[1000:1600],
        "a" * 400,
        "b" * 401,
    ]
    removed_counts = collect_column_by_doc_id(
        remove_repeated_passages(create_documents_df(spark, texts)), "n_removed"
    )
    assert removed_counts == [400, 400, 0, 0, 0, 0, 0, 0, 401]


@pytest.mark.parametrize(
    ("width", "bucket_runs", "broadcast"), [(400, 8, 1 << 24), (70, 1024, 0)]
)
def test_removal_matches_brute_force_including_oversized_buckets(
    spark, configure, width, bucket_runs, broadcast
):
    configure(BROADCAST_BYTES_KEY, broadcast)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text_from_excerpts(i, generate_text(0, 300), width)
            for i in range(1, 80)
        ),
        *[generate_text(100, 200)] * 40,
    ]
    texts += [
        generate_text(101, 20_000),
        generate_text(101, 20_000)[7:],
        "é" + "ü" * width,
        "ũ" + "ü" * width + "ö",
    ]
    actual = collect_sorted_records(
        remove_repeated_passages(
            create_documents_df(spark, texts), width, bucket_runs, shared_words=17
        )
    )
    shared_positions = [
        [i for span in row["shared_spans"] for i in range(*span.values())]
        for row in actual
    ]
    assert shared_positions == brute_force_shared_positions(texts, 17) and [
        row["n_shared_words"] for row in actual
    ] == list(map(len, shared_positions))
    assert [
        (row["removed_spans"], row["kept_bytes"]) for row in actual
    ] == brute_force_remove_duplicates(texts, width)
    assert all(
        row["kept_text"] == row["kept_bytes"].decode(errors="replace") for row in actual
    )


def test_detects_duplicate_within_document_in_oversized_bucket(spark):
    passages = [
        f"{generate_text(i, 9)} {generate_text(0, 8)} {generate_text(100 + i, 9)}"
        for i in range(1, 30)
    ]
    texts = [f"{passages[0]} # {passages[0]}", *passages[1:]]
    actual = collect_sorted_records(
        remove_repeated_passages(create_documents_df(spark, texts), 96, bucket_runs=2)
    )
    assert [
        (row["removed_spans"], row["kept_bytes"]) for row in actual
    ] == brute_force_remove_duplicates(texts, 96)


def test_reports_passage_of_short_words_shared_with_another_document(spark):
    def make_passage(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    texts = [
        f"x {make_passage('a', 51)} y",
        make_passage("a", 51).replace(" ", "\n"),
        make_passage("b", 50),
        make_passage("b", 50) + " z",
    ]
    texts += [
        f"{make_passage('c', 60)} {make_passage('c', 60)}",
        "ho " * 90,
        "ho " * 51,
    ]
    actual = collect_sorted_records(
        remove_repeated_passages(create_documents_df(spark, texts), shared_words=51)
    )
    assert [(row["n_removed"], row["n_shared_words"]) for row in actual] == [
        (0, n) for n in (51, 51, 0, 0, 0, 90, 51)
    ]


def test_exact_duplicates_are_not_detected_without_suffix_sort(spark):
    class EmptySortSuffixSearch(SuffixSearch):
        def _sort_homes(self, batches):
            return (result[:0] for result in super()._sort_homes(batches))

    ship_package(spark)
    docs_df = create_documents_df(spark, [*[generate_text(0, 200)] * 3, "ho " * 700])
    chunks_df = docs_df.selectExpr(
        "doc_id AS key", "0L AS check", "doc_id AS owner", "binary(text) AS content"
    )
    assert (
        EmptySortSuffixSearch({BYTES: 400, WORDS: 51}, 1024)
        .repeats(chunks_df)
        .isEmpty()
    )


def test_report_matches_brute_force(spark, small_dir):
    texts = [row["text"] for row in stored(small_dir, "documents")]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
            len(shared_positions),
            bool(shared_positions),
        )
        for text, (spans, kept_bytes), shared_positions in zip(
            texts,
            brute_force_remove_duplicates(texts, 400),
            brute_force_shared_positions(texts, 51),
        )
    ]
    assert any(row[2] for row in expected) and any(row[-1] for row in expected)
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_records(queries.suffix_array_dedup(spark, small_dir))
    ] == expected
