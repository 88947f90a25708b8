"""Test lookup-table inner products against matrix multiplication, and mined triplets against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table
from windrow.llm.four_russians import (
    to_bit_planes,
    compute_inner_products,
    build_subset_sum_tables,
)
from windrow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_triplets(
    rows: list[tuple], anchors: range, n_positives: int, n_negatives: int, band: tuple
) -> list[tuple]:
    valid_rows = {}
    for vec_id, embedding, label in rows:
        if None not in (vec_id, embedding, label) and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            row = label, [math.floor(256 * x) for x in embedding]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triplets = []
    for anchor in sorted(valid_rows.keys() & anchors):
        label, anchor_vector = valid_rows[anchor]
        scores = {
            candidate: sum(a * b for a, b in zip(anchor_vector, vector))
            for candidate, (_, vector) in valid_rows.items()
        }
        ranked = sorted(
            valid_rows.keys() - {anchor},
            key=lambda candidate: (-scores[candidate], candidate),
        )
        for positive in [
            candidate for candidate in ranked if valid_rows[candidate][0] == label
        ][:n_positives]:
            low, high = (percent * scores[positive] for percent in band)
            negatives = [
                candidate
                for candidate in ranked
                if valid_rows[candidate][0] != label
                and low <= 100 * scores[candidate] <= high
            ]
            for rank, negative in enumerate(negatives[:n_negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


@pytest.mark.parametrize(
    ("anchor_size", "candidate_size"),
    [(1, 1), (2, 128), (128, 128), (4000, 3), (2**28, 2**28)],
)
def test_lookup_tables_compute_exact_inner_products(anchor_size, candidate_size):
    rng = np.random.default_rng(anchor_size)
    anchors = rng.integers(-anchor_size, anchor_size, (9, 24), endpoint=True)
    candidates = rng.integers(-candidate_size, candidate_size, (700, 24))
    anchors[:2], candidates[:2] = [[anchor_size], [-anchor_size]], [
        [-candidate_size],
        [candidate_size - 1],
    ]
    np.testing.assert_array_equal(
        compute_inner_products(
            build_subset_sum_tables(anchors), to_bit_planes(candidates)
        ),
        anchors @ candidates.T,
    )


@pytest.mark.parametrize(
    ("block_values", "counts", "band"),
    [(2**21, (5, 5), (80, 100)), (2**13, (2, 9), (50, 110))],
)
def test_triplets_match_brute_force_with_ties_duplicates_and_edge_cases(
    spark, block_values, counts, band
):
    rng = np.random.default_rng(0)
    rows = [
        (i, (rng.integers(-3, 4, 11) / 100).tolist(), "abc"[i % 3]) for i in range(400)
    ]
    rows += [(i, [0.02] * 11, "abc"[i % 3]) for i in range(400, 600)]
    rows += [
        (600, None, "a"),
        (602, [1.0, None], "a"),
        (604, [math.nan], "b"),
        (606, [-math.inf, 1.0], "c"),
    ]
    rows += [
        (608, [1.0] * 11, None),
        (None, [1.0] * 11, "a"),
        (610, [], "a"),
        (612, [0.5, -0.0], "b"),
    ]
    rows += [
        (614, [0.1] * 30, "alone"),
        (616, [-300.0] * 11, "c"),
        rows[2],
        rows[2],
        (4, [0.3] * 11, "a"),
    ]
    conflicting_columns = {
        name: F.lit("ignored")
        for name in ("vector", "tile", "is_anchor", "rank", "least", "a.b")
    }
    embeddings_df = table(spark, SCHEMA, rows).withColumns(conflicting_columns)
    triplets_df = mine_hard_negatives(
        embeddings_df,
        F.expr("vec_id % 2 = 0"),
        *counts,
        band,
        block_values=block_values,
    )
    expected = brute_force_triplets(rows, range(0, 700, 2), *counts, band)
    assert (
        len(expected) > 1000 and sorted(map(tuple, triplets_df.collect())) == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [0.5], "a"), (3, [0.5], "b")], [(0, [0.5], "a"), (2, [0.5], "a")]]
)
def test_returns_no_triplets_for_empty_input_no_anchors_or_single_label(spark, rows):
    triplets_df = mine_hard_negatives(
        table(spark, SCHEMA, rows), F.expr("vec_id % 2 = 0")
    )
    assert triplets_df.collect() == [] and dict(triplets_df.dtypes)["rank"] == "int"


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="overflow"):
        mine_hard_negatives(table(spark, SCHEMA, [(0, [1e30], "a")]), F.lit(True))
