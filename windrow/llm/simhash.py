"""Cluster near-duplicates by SimHash fingerprint using covering locality-sensitive hashing (Pagh, 2016).

Each hash table is keyed on the bits selected by one mask. For any `radius` differing bits, at least one mask excludes
them all, so there are no false negatives. Identical fingerprints are deduplicated first, oversized buckets are split
with a covering family over their remaining bits, and each bucket emits a spanning forest instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from windrow.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    with_arrow_columns,
)
from windrow.llm.columns import PassthroughColumns
from windrow.llm.components import connected_components
from windrow.operators.frames import derive, top_n_per_group, aggregate_by
from windrow.operators.lookup import LookupTable, attach
from windrow.runtime import materialise, ship_package

SEED = 42
MAX_RADIUS = 7

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit `simhash` column, with each bit set if it is set in over half of the word shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words is a single
    shingle. Null texts and texts without words get fingerprint 0. Texts are never truncated and must fit in task memory.
    """
    return with_arrow_columns(
        docs,
        ["text"],
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "simhash long",
    )


def cluster_near_duplicates(
    fingerprinted: DataFrame, radius: int = 3, bucket_limit: int = 512
) -> DataFrame:
    """Add `component_id` (smallest doc_id) and `component_size` (row count) for each row's connected component.

    Rows are connected when their fingerprints are within Hamming distance `radius`. The input needs `doc_id` and
    `simhash` and is materialised once, so drop large unused columns first. Rows with a null id are clustered normally;
    a component with only such rows has a null id. `bucket_limit` caps the number of fingerprints compared directly
    and does not affect the result.
    """
    passthrough = PassthroughColumns(fingerprinted, "doc_id", "simhash")
    return passthrough.restore(
        _with_components(passthrough.rows, radius, bucket_limit),
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_limit: int = 512
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the smallest doc_id, breaking ties by text."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    df = _with_components(
        add_fingerprints(passthrough.rows, shingle_words), radius, bucket_limit
    )
    representatives = top_n_per_group(
        df.filter("component_size > 1 AND doc_id <=> component_id"),
        ["component"],
        ["text"],
    )
    return passthrough.restore(
        df.filter("component_size = 1").unionByName(representatives)
    )


def build_covering_masks(base_mask: int, radius: int) -> list[int]:
    """Return signed 64-bit masks extending `base_mask`, such that any `radius` free bits are all excluded by some mask.

    Each free bit is assigned a non-zero binary vector of length radius + 1, and mask v selects the bits whose vector
    has an odd dot product with v. Any `radius` vectors are all orthogonal to some non-zero v.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    masks = []
    for v in vectors:
        selected_bits = (
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        masks.append(
            base_mask
            | sum(-(1 << 63) if bit == 63 else 1 << bit for bit in selected_bits)
        )
    return sorted(set(masks))


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return edges (a, b) over distinct `simhash` values with the same connectivity as all pairs within `radius` bits."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_RADIUS}")
    spark = fingerprints.sparkSession
    ship_package(spark)
    # A bucket above this limit has more than `radius` free bits, so every finer mask adds some and splitting terminates.
    limit = max(bucket_limit, 2**radius)

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = {
                edge
                for members in batch["members"]
                for edge in _build_spanning_forest(members.values.to_numpy(), radius)
            }
            yield pa.record_batch(
                list(np.array(list(edges), np.int64).reshape(-1, 2).T), names=["a", "b"]
            )

    oversized = fingerprints.selectExpr("simhash", "0L AS mask")
    masks = [0]
    final_buckets = []
    while masks:
        keyed = _expand_to_finer_masks(oversized, masks, radius).selectExpr(
            "simhash", "finer AS mask", "simhash & finer bits"
        )
        keyed = materialise(keyed.distinct()) if final_buckets else keyed
        bucket_sizes = LookupTable(
            aggregate_by(keyed, ["mask", "bits"], size="count(*)").filter("size > 1"),
            ["mask", "bits"],
        )
        with_sizes = bucket_sizes.attach(keyed)
        final_buckets.append(
            aggregate_by(
                with_sizes.filter(f"size <= {limit}"),
                ["mask", "bits"],
                members="collect_list(simhash)",
            )
        )
        oversized = with_sizes.filter(f"size > {limit}").select("simhash", "mask")
        masks = [
            row.mask
            for row in bucket_sizes.table.filter(f"size > {limit}")
            .select("mask")
            .distinct()
            .collect()
        ]
    return (
        reduce(DataFrame.unionByName, final_buckets)
        .select("members")
        .mapInArrow(generate_edges, "a long, b long")
    )


def _expand_to_finer_masks(df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each row into one row per `finer` mask in the covering family of its `mask`."""
    if len(masks) == 1:
        return derive(
            df,
            finer=f"explode(array({', '.join(f'{m}L' for m in build_covering_masks(*masks, radius))}))",
        )
    mask_pairs = [
        (mask, finer) for mask in masks for finer in build_covering_masks(mask, radius)
    ]
    mask_lookup = df.sparkSession.createDataFrame(
        pa.table(list(zip(*mask_pairs)), names=["mask", "finer"])
    )
    return df.join(F.broadcast(mask_lookup), "mask")


def _with_components(df: DataFrame, radius: int, bucket_limit: int) -> DataFrame:
    df = materialise(df)
    fingerprints = materialise(
        aggregate_by(df, ["simhash"], first_id="min(doc_id)", copies="count(*)")
    )
    components = connected_components(
        find_spanning_edges(fingerprints, radius, bucket_limit)
    ).withColumnRenamed("node", "simhash")
    clustered = attach(fingerprints, components, ["simhash"], "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    clustered = derive(clustered, component="coalesce(component, simhash)")
    component_stats = aggregate_by(
        clustered,
        ["component"],
        component_id="min(first_id)",
        component_size="sum(copies)",
    )
    membership = attach(
        clustered.select("simhash", "component"), component_stats, ["component"]
    )
    return derive(
        attach(df, membership, ["simhash"], "left"),
        component_id="coalesce(component_id, doc_id)",
        component_size="coalesce(component_size, 1)",
    )


def _build_spanning_forest(
    members: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    """Connect each fingerprint to the smallest one reachable within the bucket, using breadth-first search."""
    unvisited = np.sort(members)
    while len(unvisited) > 1:
        root, frontier, unvisited = int(unvisited[0]), unvisited[:1], unvisited[1:]
        while len(frontier) and len(unvisited):
            distances = np.bitwise_count(
                (frontier[:, None] ^ unvisited).view(np.uint64)
            )
            within_radius = (distances <= radius).any(axis=0)
            frontier, unvisited = unvisited[within_radius], unvisited[~within_radius]
            yield from ((root, member) for member in frontier.tolist())


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    hashes = [
        _hash_shingles((text or b"").split(), shingle_words) for text in lowercased
    ]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
    bin_offsets = offsets_to_parent_indices(sizes_to_offsets(shingle_counts)) * 256
    # Building a histogram for each of the eight bytes is cheaper than counting all 64 bits individually.
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def _hash_shingles(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    return np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8")
