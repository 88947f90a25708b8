"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

The search is exact. Anchors and candidates are hash-partitioned into blocks by id, which avoids skew from frequent
labels or duplicate vectors. Each pair of blocks forms a tile that one task scores using lookup tables
(`four_russians`). Each tile keeps only its top-k rows per anchor, and Spark merges the partial results. The first pass
finds the positives, which determine the score bands used to find the negatives in the second pass. Nothing is
broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.four_russians import (
    GROUP_SIZE,
    to_bit_planes,
    compute_inner_products,
    build_subset_sum_tables,
)
from windrow.operators.blocks import BlockFunction, Columns, map_numbered_blocks, vector
from windrow.operators.frames import derive, top_n_per_group, over_clause, aggregate_by
from windrow.runtime import materialise

# Number of anchors that share one set of lookup tables.
_ANCHOR_BATCH_SIZE = 128

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_TRIPLET_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    band_pct: tuple[int, int] = (80, 100),
    scale: int = 256,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Build training triplets from rows with an integer `vec_id`, an `embedding` and a `label`.

    Each component x is quantized to floor(`scale` * x), and a row's score is its inner product with the anchor. For
    each row matching `is_anchor`, the positives are the top `n_positives` other rows with the same label. Each positive
    is paired with the top `n_negatives` rows that have a different label and score within the inclusive `band_pct`
    percentage range of its score; there may be fewer or none. The result contains `anchor_id`, `positive_id`, a
    one-based `rank`, `negative_id`, `positive_score` and `negative_score`.

    Ties go to the smaller id. Rows are dropped if the id, label or vector is null, or if any component is null or
    non-finite. Rows are deduplicated by id, keeping the smallest by label and vector. Short or empty vectors are
    zero-padded. Other columns are ignored, and empty input yields no triplets. Raises ValueError if components are
    large enough for a score to overflow 64 bits. `block_values` limits the number of components per block and does not
    affect the result.
    """
    quantized = materialise(_quantize_embeddings(embeddings, is_anchor, scale))
    tiles = _Tiles.of(quantized, block_values)
    anchors = quantized.filter("is_anchor")

    matches = tiles.search(
        anchors, partial(_find_positives, n_positives), _POSITIVE_COLUMNS
    )
    top_positives = top_n_per_group(
        matches, ["anchor_id"], ["positive_score DESC", "positive_id"], n_positives
    )
    positives_by_anchor = aggregate_by(
        top_positives,
        ["anchor_id"],
        positives="collect_list(struct(positive_id, positive_score))",
    )
    with_positives = anchors.join(
        positives_by_anchor.withColumnRenamed("anchor_id", "vec_id"), "vec_id"
    )

    matches = tiles.search(
        with_positives,
        partial(_find_negatives, n_negatives, band_pct),
        _TRIPLET_COLUMNS,
    )
    rank_expr = f"row_number() {over_clause(['anchor_id', 'positive_id'], 'negative_score DESC', 'negative_id')}"
    triplets = derive(matches, rank=rank_expr).filter(f"rank <= {n_negatives}")
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows and return one row per id, with `label`, the quantized `vector` and `is_anchor`."""
    cast_cols = F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    df = embeddings.select(
        *cast_cols, "label", is_anchor.eqNullSafe(True).alias("is_anchor")
    )
    valid = df.dropna(subset=["vec_id", "label"]).filter(
        "forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    quantized = derive(valid, vector=f"transform(embedding, x -> floor({scale}D * x))")
    return aggregate_by(
        quantized, ["vec_id"], least="min(struct(label, vector, is_anchor))"
    ).select("vec_id", "least.*")


@dataclass(frozen=True)
class _Tiles:
    """Tiling plan: the `candidates`, the smallest type that fits their components, and the block count for each side."""

    candidates: DataFrame
    component: str
    anchor_blocks: int
    candidate_blocks: int

    @classmethod
    def of(cls, df: DataFrame, block_values: int) -> _Tiles:
        max_abs_expr = (
            "max(greatest(double(array_max(vector)), -double(array_min(vector))))"
        )
        stats = df.selectExpr(
            "count(*)", "count_if(is_anchor)", "max(size(vector))", max_abs_expr
        ).first()
        n_rows, n_anchors, n_dims, max_abs = (stat or 1 for stat in stats)
        if n_dims * max_abs**2 >= 2**62:
            raise ValueError(
                f"scaled components of {max_abs:g} could overflow a score; lower the scale"
            )
        block_rows = max(block_values // max(n_dims, _ANCHOR_BATCH_SIZE // 2), 1)
        anchor_blocks = -(-n_anchors // max(block_rows // 8, 1))
        min_candidate_blocks = (
            df.sparkSession.sparkContext.defaultParallelism // anchor_blocks
        )
        component_type = "smallint" if max_abs < 1 << 15 else "int"
        return cls(
            df,
            component_type,
            anchor_blocks,
            max(-(-n_rows // block_rows), min_candidate_blocks),
        )

    def search(
        self, anchors: DataFrame, tile_fn: BlockFunction, output_cols: tuple[str, ...]
    ) -> DataFrame:
        """Apply `tile_fn` to each tile: a block of `anchors`, flagged by `is_anchor`, and a block of candidates."""

        def block_id_expr(n_blocks: int) -> str:
            return f"pmod(xxhash64(vec_id), {n_blocks})"

        def all_block_ids_expr(n_blocks: int) -> str:
            return f"explode(sequence(0L, {n_blocks - 1}))"

        tiled_anchors = derive(
            anchors,
            down=block_id_expr(self.anchor_blocks),
            across=all_block_ids_expr(self.candidate_blocks),
        )
        tiled_candidates = derive(
            self.candidates,
            down=all_block_ids_expr(self.anchor_blocks),
            across=block_id_expr(self.candidate_blocks),
        )
        tiles = derive(
            tiled_anchors.unionByName(
                derive(tiled_candidates, is_anchor="false"), allowMissingColumns=True
            ),
            tile=f"down * {self.candidate_blocks} + across",
            vector=f"CAST(vector AS array<{self.component}>)",
        ).drop("down", "across")
        schema = ", ".join(f"{name} long" for name in output_cols)
        return map_numbered_blocks(
            tiles, "tile", self.anchor_blocks * self.candidate_blocks, tile_fn, schema
        )


def _find_positives(count: int, _key: dict, tile: pa.Table) -> Iterator[Columns]:
    positives = []
    for anchor, ids, scores in _score_candidates(tile, same_label=True):
        positives += [
            (anchor["vec_id"], ids[i], scores[i]) for i in _top_k_indices(scores, count)
        ]
    yield _rows_to_columns(positives, _POSITIVE_COLUMNS)


def _find_negatives(
    count: int, band_pct: tuple[int, int], _key: dict, tile: pa.Table
) -> Iterator[Columns]:
    triplets = []
    for anchor, ids, scores in _score_candidates(tile, same_label=False):
        for positive_id, score in map(dict.values, anchor["positives"]):
            in_band = np.flatnonzero(
                (scores >= -(-band_pct[0] * score // 100))
                & (scores <= band_pct[1] * score // 100)
            )
            top_indices = in_band[_top_k_indices(scores[in_band], count)]
            triplets += [
                (anchor["vec_id"], positive_id, score, ids[i], scores[i])
                for i in top_indices
            ]
    yield _rows_to_columns(triplets, _TRIPLET_COLUMNS)


def _score_candidates(
    tile: pa.Table, same_label: bool
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each anchor with the ids (ascending) and scores of the tile's candidates, excluding the anchor itself.

    Only candidates with the anchor's label are included if `same_label` is true, otherwise only those with other labels.
    """
    tile = tile.sort_by("vec_id").combine_chunks()
    ids = vector(tile, "vec_id")
    vectors = _to_padded_matrix(tile["vector"].chunk(0))
    is_anchor = vector(tile, "is_anchor")
    labels = tile["label"].chunk(0).dictionary_encode().indices.to_numpy()
    anchors = np.flatnonzero(is_anchor)
    candidates = np.flatnonzero(~is_anchor)
    anchors = anchors[np.argsort(labels[anchors])]
    planes = to_bit_planes(vectors[candidates])
    for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
        batch = anchors[start : start + _ANCHOR_BATCH_SIZE]
        label_filter = (
            np.isin(labels[candidates], labels[batch]) if same_label else slice(None)
        )
        candidate_ids = ids[candidates[label_filter]]
        candidate_labels = labels[candidates[label_filter]]
        products = compute_inner_products(
            build_subset_sum_tables(vectors[batch]), planes[:, :, label_filter]
        )
        for anchor, label, scores in zip(
            tile.drop_columns("vector").take(batch).to_pylist(), labels[batch], products
        ):
            is_eligible = ((candidate_labels == label) == same_label) & (
                candidate_ids != anchor["vec_id"]
            )
            yield anchor, candidate_ids[is_eligible], scores[is_eligible]


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` highest scores, breaking ties by lowest index."""
    indices = np.arange(len(scores))
    if len(scores) > count:
        indices = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return indices[np.argsort(-scores[indices], kind="stable")[:count]]


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to a multiple of `GROUP_SIZE` dimensions."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    padded = np.zeros(
        (len(vectors), max(-(-lengths.max() // GROUP_SIZE), 1) * GROUP_SIZE),
        values.dtype,
    )
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
    return padded


def _rows_to_columns(rows: list[tuple], column_names: tuple[str, ...]) -> Columns:
    return dict(
        zip(column_names, np.array(rows, np.int64).reshape(-1, len(column_names)).T)
    )
