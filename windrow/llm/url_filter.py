"""Filter URLs with static rules, falling back to path templates learned per host. Implemented entirely in Spark SQL.

Each host's paths form a tree that is traversed level by level. Variable segments become wildcards, and sibling branches
with similar label distributions are merged along with their subtrees. Each path maps to a template such as
`/{en..fr}/tag/*`, which is blocked if, after smoothing, nearly all of its labelled URLs are unwanted. A few labelled
URLs can therefore classify whole sections of a site.

The tree is built from counts per host and path, and every join back uses a size-aware or salted lookup. Depth is
unlimited, but only branching nodes need an iteration: chains of non-branching segments are consumed in a single step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.columns import PassthroughColumns, ascii_lower
from windrow.operators.frames import derive, max_count, aggregate_by
from windrow.operators.lookup import attach
from windrow.runtime import materialise

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HEX_ID = r"(?<=/)(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{16,}+"
_SUM_AGGREGATES = {
    name: f"sum({name})" for name in ("n_urls", "n_labelled", "n_unwanted")
}


class UrlRule(NamedTuple):
    """Applies `verdict` to URLs on `host` or any of its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class TemplateOptions:
    """Options for building and scoring path templates.

    A segment is variable if fewer than `min_urls` URLs have it at that position. Branches with fewer than `min_labels`
    labels are never merged. Branches within `max_z` standard errors of their parent's unwanted rate are merged
    together; the rest are merged if their purity falls in the same one of `purity_bands` bins. Purity is smoothed with
    `prior_labels` pseudo-counts, half of them unwanted.
    """

    min_urls: int = 5
    min_labels: int = 5
    max_z: float = 3.0
    purity_bands: int = 5
    prior_labels: float = 4.0
    reject_purity: float = 0.8

    @property
    def purity(self) -> str:
        """SQL expression for the smoothed fraction of unwanted URLs."""
        return f"((n_unwanted + {self.prior_labels / 2}D) / (n_labelled + {self.prior_labels}D))"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    unwanted: Column | None = None,
    options: TemplateOptions = TemplateOptions(),
) -> DataFrame:
    """Add the `host`, `path`, matching `rule`, `template`, `purity` and `verdict` for each `url`.

    The longest rule takes precedence, and blocking rules win ties. A URL is labelled by its rule, falling back to
    `unwanted`, a boolean column on `pages` that is null if unknown. Duplicate rows are each counted. Null URLs and URLs
    without `://` get an empty host and path; their labels are ignored and they are allowed.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    label = F.lit(None) if unwanted is None else unwanted
    labelled_df = _parse_urls(
        pages.select("url", label.cast("boolean").alias("unwanted")), rules
    )
    labelled_df = derive(
        labelled_df,
        unwanted=f"IF(host = '', NULL, coalesce(ruling.verdict = '{BLOCK}', unwanted))",
    )
    passthrough = PassthroughColumns(pages, "url")
    scored_df = attach(
        _parse_urls(passthrough.rows, rules),
        learn_templates(labelled_df, options),
        ["host", "shape"],
        "left",
    )
    template_verdict_expr = (
        f"IF(purity >= {options.reject_purity}, '{BLOCK}', '{ALLOW}')"
    )
    scored_df = derive(
        scored_df,
        rule="ruling.rule",
        verdict=f"coalesce(ruling.verdict, {template_verdict_expr})",
    )
    return passthrough.restore(
        scored_df, "host", "path", "rule", "verdict", "template", "purity"
    )


def learn_templates(
    labelled_df: DataFrame, options: TemplateOptions = TemplateOptions()
) -> DataFrame:
    """Learn the `template` and `purity` of each (host, shape) from the nullable label column `unwanted`."""
    count_exprs = {
        "n_urls": "count(*)",
        "n_labelled": "count(unwanted)",
        "n_unwanted": "count_if(unwanted)",
    }
    segments_expr = "IF(shape = '', array(), split(shape, '/'))"
    shapes_df = materialise(
        derive(
            aggregate_by(labelled_df, ["host", "shape"], **count_exprs),
            rest=segments_expr,
            template="''",
        )
    )
    completed_dfs = []
    while depth := max_count(shapes_df.selectExpr("size(rest) AS depth"), "depth"):
        completed_dfs.append(shapes_df.filter("size(rest) = 0"))
        shapes_df = derive(
            shapes_df.filter("size(rest) > 0"),
            segment="rest[0]",
            rest="slice(rest, 2, size(rest))",
        )
        shapes_df = attach(
            shapes_df,
            _merge_branches(shapes_df, options),
            ["host", "template", "segment"],
        )
        shapes_df = materialise(
            derive(shapes_df, template="concat_ws('/', template, merged)").drop(
                "segment", "merged"
            )
        )
        if depth > 2:
            shapes_df = materialise(_advance_to_next_branch(shapes_df, options))
    shapes_df = reduce(DataFrame.unionByName, completed_dfs, shapes_df)
    templates_df = derive(
        aggregate_by(shapes_df, ["host", "template"], **_SUM_AGGREGATES),
        purity=options.purity,
    ).drop(*_SUM_AGGREGATES)
    scored_df = attach(shapes_df, templates_df, ["host", "template"])
    return scored_df.selectExpr(
        "host", "shape", "IF(template = '', '/', template) AS template", "purity"
    )


def _advance_to_next_branch(
    shapes_df: DataFrame, options: TemplateOptions
) -> DataFrame:
    """Move leading segments from `rest` to `template`, up to the point where the paths below a node diverge.

    Below a node with too few URLs, every segment is a wildcard, so the paths never diverge.
    """
    node_keys = ["host", "template"]
    subtrees_df = aggregate_by(
        shapes_df.filter("size(rest) > 0"),
        node_keys,
        n_below="sum(n_urls)",
        last="max(rest)",
    )
    joined_df = attach(
        shapes_df,
        subtrees_df.filter(f"n_below >= {options.min_urls}").drop("n_below"),
        node_keys,
    )
    first_mismatch_expr = "nullif(array_position(zip_with(rest, slice(last, 1, size(rest)), (a, b) -> a != b), true), 0)"
    prefix_lengths_df = aggregate_by(
        joined_df,
        node_keys,
        n_shared=f"int(coalesce(min({first_mismatch_expr}) - 1, max(size(rest))))",
    )
    prefix_expr = (
        "IF(n_shared IS NULL, array_repeat('*', size(rest)), slice(rest, 1, n_shared))"
    )
    return derive(
        attach(shapes_df, prefix_lengths_df, node_keys, "left"),
        template=f"concat_ws('/', template, {prefix_expr})",
        rest="slice(rest, coalesce(n_shared, size(rest)) + 1, size(rest))",
    ).drop("n_shared")


def _merge_branches(shapes_df: DataFrame, options: TemplateOptions) -> DataFrame:
    """Map each `segment` below a (host, template) node to the name of its `merged` branch."""
    node_keys = ["host", "template"]
    segments_df = aggregate_by(shapes_df, [*node_keys, "segment"], **_SUM_AGGREGATES)
    segments_df = materialise(
        derive(segments_df, branch=f"IF(n_urls < {options.min_urls}, '*', segment)")
    )
    parents_df = aggregate_by(
        segments_df, node_keys, share="try_divide(sum(n_unwanted), sum(n_labelled))"
    )
    branches_df = attach(
        aggregate_by(segments_df, [*node_keys, "branch"], **_SUM_AGGREGATES),
        parents_df,
        node_keys,
    )
    merge_key_expr = f"""CASE
        WHEN n_labelled < {options.min_labels} THEN concat('alone/', branch)
        WHEN abs(n_unwanted - n_labelled * share) <= {options.max_z} * sqrt(n_labelled * share * (1 - share))
            THEN 'typical'
        ELSE concat('band/', floor({options.purity} * {options.purity_bands})) END"""
    branches_df = derive(branches_df, kin=merge_key_expr).select(
        *node_keys, "branch", "kin"
    )
    merged_name_expr = """CASE WHEN bool_or(branch = '*') THEN '*' WHEN count(*) = 1 THEN min(branch)
        ELSE concat('{', min(branch), '..', max(branch), '}') END"""
    merged_df = attach(
        branches_df,
        aggregate_by(branches_df, [*node_keys, "kin"], merged=merged_name_expr),
        [*node_keys, "kin"],
    )
    return attach(segments_df, merged_df, [*node_keys, "branch"]).select(
        *node_keys, "segment", "merged"
    )


def _parse_urls(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add `host`, `path`, `ruling` (the matching rule) and `shape` (the path with IDs and numbers as wildcards)."""
    host_expr, path_expr = (
        f"coalesce(regexp_extract(url, '{_HOST_AND_PATH}', {group}), '')"
        for group in (1, 2)
    )
    df = derive(derive(df, host=host_expr, path=path_expr), host=ascii_lower("host"))
    masked_path_expr = f"regexp_replace(regexp_replace(path, r'{_HEX_ID}', '{{id}}'), '[0-9]+', '{{n}}')"
    shape_expr = f"btrim(regexp_replace({masked_path_expr}, '/+', '/'), '/')"
    return derive(df, shape=shape_expr).withColumn("ruling", _match_rules(rules))


def _match_rules(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    rules_by_precedence = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    match_exprs = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in rules_by_precedence
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
