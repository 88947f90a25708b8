"""Partition large groups of points into spatial cells of about one block each, and route queries to cells.

Split points and heavily duplicated points are determined from a 1-in-n sample of ids, selected by hash. Sampling only
affects load balancing: every point is assigned to a cell, and any choice of split points gives the same neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from windrow.operators.blocks import count_blocks
from windrow.operators.frames import derive, top_n_per_group, aggregate_by
from windrow.operators.lookup import LookupTable, attach
from windrow.operators.point_search import TIE_TOLERANCE_FACTOR
from windrow.runtime import block_rows, materialise

FAN_OUT = 8
PROBES_PER_BLOCK = 2000


class SpatialPartitions:
    """The rows of a nearest-neighbour join, each with its `_cell` and its distance to the cell boundary, `_margin`."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], max_blocks: int):
        self.keys = list(keys)
        self.cell_keys = [*keys, "_cell"]
        self._n_levels = math.ceil(math.log(max_blocks, FAN_OUT))
        stride = max(block_rows(rows.sparkSession) // PROBES_PER_BLOCK, 1)
        self._is_probe = f"pmod(xxhash64(id, 2), {stride}) = 0"
        self._probes_per_block = block_rows(rows.sparkSession) / stride

        assigned_df = derive(
            self._without_surplus_copies(rows), _cell="0L", _margin="double('Infinity')"
        )
        for _ in range(self._n_levels):
            assigned_df = self._cut(assigned_df)
        assigned_df = materialise(assigned_df)
        self.points = derive(assigned_df.filter("_is_point"), is_scored="false")
        self.queries = derive(assigned_df.filter("is_scored"), _is_point="false")

    def meet(self, queries: DataFrame) -> DataFrame:
        """Hash each cell's queries into blocks and replicate its points, flagged `_is_point`, to every `block`."""
        block_counts = LookupTable(
            count_blocks(queries, self.cell_keys), self.cell_keys
        )
        salted_queries = derive(
            block_counts.attach(queries), block="pmod(xxhash64(id), n_blocks)"
        )
        replicated_points = derive(
            block_counts.attach(self.points),
            block="explode(sequence(0L, n_blocks - 1))",
        )
        return salted_queries.unionByName(
            replicated_points, allowMissingColumns=True
        ).drop("n_blocks")

    def visits(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every cell within `_reach` except `_home`, using one equi-join per tree level."""
        coordinates = self.points.selectExpr(
            *self.cell_keys, "posexplode(x) AS (axis, value)"
        )
        extents = materialise(
            aggregate_by(
                coordinates,
                [*self.cell_keys, "axis"],
                low="min(value)",
                high="max(value)",
            )
        )
        gaps = "zip_with(x, box.sides, (v, side) -> greatest(side.low - double(v), double(v) - side.high, 0D))"
        distance = f"""CASE metric WHEN 'euclidean' THEN sqrt(aggregate({gaps}, 0D, (sum, gap) -> sum + gap * gap))
                       WHEN 'manhattan' THEN aggregate({gaps}, 0D, (sum, gap) -> sum + gap)
                       ELSE array_max({gaps}) END"""
        routed_df = derive(queries, _cell="0L")
        for levels_below in reversed(range(self._n_levels)):
            nodes = derive(extents, _cell=f"_cell DIV {FAN_OUT**levels_below}")
            bounds = aggregate_by(
                nodes, [*self.cell_keys, "axis"], low="min(low)", high="max(high)"
            )
            boxes = aggregate_by(
                bounds,
                self.cell_keys,
                sides="array_sort(collect_list(struct(axis, low, high)))",
            )
            children = derive(boxes, child="_cell", _cell=f"_cell DIV {FAN_OUT}")
            boxes_by_parent = aggregate_by(
                children, self.cell_keys, _boxes="collect_list(struct(child, sides))"
            )
            nearby_cells = f"explode(filter(_boxes, box -> {distance} <= {TIE_TOLERANCE_FACTOR}D * _reach).child)"
            routed_df = attach(routed_df, boxes_by_parent, self.cell_keys).selectExpr(
                *queries.columns, f"{nearby_cells} AS _cell"
            )
        return routed_df.filter("_cell != _home")

    def _without_surplus_copies(self, rows: DataFrame) -> DataFrame:
        """Flag training rows as `_is_point`. Of frequent duplicates, flag only the lowest ids: no others can be neighbours."""
        hashed_df = derive(rows, _spot=f"xxhash64(x, {', '.join(self.keys)})")
        train_df = hashed_df.filter("is_train")
        sample_counts = aggregate_by(
            train_df.filter(self._is_probe),
            ["_spot"],
            n="count(*)",
            k="max(n_neighbors)",
        )
        hot_keys = LookupTable(
            sample_counts.filter(f"n > 1 + {self._probes_per_block / FAN_OUT}").drop(
                "n"
            ),
            ["_spot"],
        )
        k = hot_keys.table.selectExpr("max(k)").first()[0]
        if k is None:
            return derive(rows, _is_point="is_train")
        dedup_keys = ["_spot", *self.keys, "x", "first_step"]
        cutoff_ids = aggregate_by(
            top_n_per_group(hot_keys.attach(train_df), dedup_keys, ["id"], k),
            dedup_keys,
            _last_id="max(id)",
        )
        flagged_df = derive(
            attach(hashed_df, cutoff_ids, dedup_keys, "left"),
            _is_point="is_train AND coalesce(id <= _last_id, true)",
        )
        return flagged_df.drop("_spot", "_last_id")

    def _cut(self, df: DataFrame) -> DataFrame:
        """Split each cell along its widest axis into as many equal parts as needed, and update `_margin`.

        Jitter far smaller than any real difference spreads equal values across the parts, so ties can't cause skew.
        """

        def add_jitter(value: str) -> str:
            return f"{value} + 1e-9 * (1 + abs({value})) * pmod(xxhash64(id, 1), 1000003) / 1000003"

        quantile_levels = ", ".join(f"{step / FAN_OUT}D" for step in range(1, FAN_OUT))
        sample_df = df.filter(f"_is_point AND {self._is_probe}")
        axis_stats = aggregate_by(
            sample_df.selectExpr(
                *self.cell_keys, "id", "posexplode(x) AS (_axis, value)"
            ),
            [*self.cell_keys, "_axis"],
            n="count(*)",
            cuts=f"percentile_approx({add_jitter('double(value)')}, array({quantile_levels}), 1000)",
        )
        n_parts = f"least({FAN_OUT}, greatest(1, pow(2, ceil(log2(n / {self._probes_per_block}D)))))"
        widest_axes = top_n_per_group(
            axis_stats,
            self.cell_keys,
            ["array_max(cuts) - array_min(cuts) DESC", "_axis"],
        ).selectExpr(
            *self.cell_keys,
            "_axis",
            f"filter(cuts, (cut, i) -> (i + 1) % ({FAN_OUT} / {n_parts}) = 0) AS _cuts",
        )
        binned_df = derive(
            attach(df, widest_axes, self.cell_keys, "left"), _value="double(x[_axis])"
        )
        binned_df = derive(binned_df, _nudged=add_jitter("_value"))
        binned_df = derive(
            binned_df,
            _part=" + ".join(
                f"IF(get(_cuts, {i}) < _nudged, 1, 0)" for i in range(FAN_OUT - 1)
            ),
        )
        bounds = ("get(_cuts, _part - 1)", "get(_cuts, _part)")
        margins = ", ".join(
            f"abs({bound} - _value) - 1e-8 * (1 + abs({bound}))" for bound in bounds
        )
        reassigned_df = derive(
            binned_df,
            _cell=f"_cell * {FAN_OUT} + _part",
            _margin=f"least(_margin, {margins})",
        )
        return reassigned_df.select(*df.columns)
