"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each iteration reassigns a node's edges to its representative: the node with the lowest hash among itself and its
neighbours. This removes a constant fraction of the nodes regardless of graph topology. An iteration is one
pre-aggregated minimum and two salted joins, so neither a long chain nor a high-degree node skews work onto one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.operators.frames import explode_variants, aggregate_by
from windrow.operators.lookup import LookupTable, attach
from windrow.runtime import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (a, b) to `component`, a representative node of its component. Ignores self-loops."""
    edges = _deduplicate_edges(edges)
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        endpoint_pairs = [
            {"node": node, "other": other} for node in "ab" for other in "ab"
        ]
        representative_expr = f"min_by(other, xxhash64({len(mappings)}, other))"
        lookup = LookupTable(
            aggregate_by(
                explode_variants(edges, [], endpoint_pairs),
                ["node"],
                component=representative_expr,
            ),
            ["node"],
        )
        mappings.append(lookup.table)
        partly_relabelled = lookup.attach(
            edges.selectExpr("a AS node", "b")
        ).selectExpr("component AS a", "b AS node")
        edges = _deduplicate_edges(
            lookup.attach(partly_relabelled).selectExpr("a", "component AS b")
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = attach(
            mapping.selectExpr("node AS origin", "component AS node"),
            components,
            ["node"],
            "left",
        )
        components = joined.selectExpr(
            "origin AS node", "coalesce(component, node) AS component"
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialise(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
