"""Test SimHash fingerprints, the covering-mask guarantee and connected components against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_column_by_doc_id,
    generate_text,
    collect_sorted_records,
    stored,
    table,
)
from windrow.llm import queries
from windrow.llm.components import connected_components
from windrow.llm.simhash import (
    add_fingerprints,
    build_covering_masks,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from windrow.runtime import BROADCAST_BYTES_KEY


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: list[int]) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 3
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return labels.tolist()


def test_fingerprints_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one two three",
        "One two three four",
        generate_text(0, 5000),
    ]
    actual = collect_column_by_doc_id(
        add_fingerprints(create_documents_df(spark, texts)), "simhash"
    )
    assert [value % 2**64 for value in actual] == list(map(brute_fingerprint, texts))


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_radius(radius):
    for fixed_mask in (0, build_covering_masks(0, 3)[0]):
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        masks = np.array(build_covering_masks(fixed_mask, radius)).view(np.uint64)
        differences = np.array(
            [sum(bits) for bits in combinations(free_bits, radius)], np.uint64
        )
        assert ((differences[:, None] & masks) == 0).any(axis=1).all()
        assert np.bitwise_count(masks).min() >= 64 - 0.6 * len(free_bits)


def test_clusters_match_brute_force_for_chains_and_oversized_buckets(spark):
    rng = random.Random(0)

    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre, chain = rng.getrandbits(64), [2**63]
    for step in range(40):
        chain.append(flip_bits(chain[-1], 4 if step % 15 == 14 else 3))
    fingerprints = [
        *chain,
        *(flip_bits(centre, rng.randint(2, 5)) for _ in range(300)),
        *[0] * 100,
        2**64 - 1,
    ]
    rng.shuffle(fingerprints)
    df = table(
        spark,
        "doc_id long, simhash long",
        list(enumerate(np.array(fingerprints, "u8").view("i8").tolist())),
    )
    assert collect_column_by_doc_id(
        cluster_near_duplicates(df, bucket_limit=8), "component_id"
    ) == brute_force_components(fingerprints)


def test_connected_components_of_chain_and_star_graphs_without_broadcast(
    spark, configure
):
    configure(BROADCAST_BYTES_KEY, 0)
    edges = [
        *((i, i + 1) for i in range(8)),
        *((100, i) for i in range(101, 400)),
        (500, 501),
        (501, 500),
        (9, 9),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        table(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(9)),
        list(range(100, 400)),
        [500, 501],
    ]


def test_keeps_exactly_one_row_per_cluster(spark):
    long_text = generate_text(0, 4000)
    other_text = generate_text(1, 100)
    null_id_text = generate_text(2, 100)
    rows = [
        (5, long_text),
        (3, long_text + " Amen."),
        (None, long_text),
        (8, other_text),
        (8, other_text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    deduplicated = drop_near_duplicates(
        table(spark, "doc_id long, text string", rows)
    ).collect()
    assert len(deduplicated) == 3 and set(map(tuple, deduplicated)) == {
        rows[1],
        rows[3],
        rows[5],
    }


def test_report_matches_brute_force(spark, small_dir):
    rows = stored(small_dir, "documents")
    fingerprints = [brute_fingerprint(row["text"]) for row in rows]
    actual = collect_sorted_records(queries.simhash_near_dedup(spark, small_dir))
    assert [row["fingerprint"] for row in actual] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in actual] == [
        rows[i]["doc_id"] for i in brute_force_components(fingerprints)
    ]
    assert any(row["component_size"] > 1 for row in actual)
