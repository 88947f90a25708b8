"""Test URL parsing and rule matching against a pure Python reference, and the template tree on synthetic sites."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, collect_sorted_records, stored, table
from windrow.llm import queries
from windrow.llm.page_labels import label_pages
from windrow.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from windrow.runtime import BROADCAST_BYTES_KEY


def by_rules(url: str | None) -> tuple:
    """Return the URL's host, path, longest matching rule and that rule's verdict."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def reference_template_groups(
    urls: list[tuple[list[str], bool | None]], depth: int = 0
) -> list[list]:
    """Recursively group one host's (segments, label) pairs by template, using the default options."""
    descendants = [url for url in urls if len(url[0]) > depth]
    segment_counts = Counter(path[depth] for path, _ in descendants)
    branches = defaultdict(list)
    merged_branches = defaultdict(list)
    for url in descendants:
        branches[url[0][depth] if segment_counts[url[0][depth]] >= 5 else "*"].append(
            url
        )
    for segment, branch_urls in branches.items():
        (n_labelled, n_unwanted), (total_labelled, total_unwanted) = count_labels(
            branch_urls
        ), count_labels(descendants)
        base_rate = total_unwanted / (total_labelled or 1)
        is_typical = abs(n_unwanted - n_labelled * base_rate) <= 3 * math.sqrt(
            n_labelled * base_rate * (1 - base_rate)
        )
        merged_branches[
            (
                segment
                if n_labelled < 5
                else None if is_typical else int(5 * purity(branch_urls))
            )
        ] += branch_urls
    leaf_urls = [url for url in urls if len(url[0]) == depth]
    return [leaf_urls] * bool(leaf_urls) + [
        leaf
        for branch_urls in merged_branches.values()
        for leaf in reference_template_groups(branch_urls, depth + 1)
    ]


def count_labels(urls: list) -> tuple[int, int]:
    labels = [label for _, label in urls if label is not None]
    return len(labels), sum(labels)


def purity(urls: list) -> float:
    n_labelled, n_unwanted = count_labels(urls)
    return (n_unwanted + 2) / (n_labelled + 4)


def assert_follows_rules(records: list[dict], urls: list) -> None:
    actual = [
        (row["host"], row["path"], row["rule"], row["rule"] and row["verdict"])
        for row in records
    ]
    assert actual == list(map(by_rules, urls))
    assert all(row["verdict"] == ALLOW for row in records if row["rule"] is None)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://com",
            "http://example.com?x=/en/",
            "file:///es/1",
        ),
        *(
            "HTTP://WWW.Example.COM/en/A?b#c",
            "https://m.www.example.com/en/",
            "https://awww.example.com/en/x",
        ),
        *(
            "https://notexample.com/en/",
            "https://example.com/EN/",
            "https://example.com/en",
            "x://net/fr/#://com/",
        ),
        *(
            "https://example.com:80/en/",
            "https://É.net/es/é\n1",
            "https://a.org/?u=http://b.net/es/",
            "a://telecom/",
        ),
    ]
    pages_df = table(spark, "page_id long, url string", list(enumerate(urls)))
    assert_follows_rules(
        collect_sorted_records(filter_urls(pages_df, queries.URL_RULES), "page_id"),
        urls,
    )


@pytest.mark.parametrize("broadcast", [1 << 24, 0])
def test_templates_propagate_labels_to_unlabelled_urls(spark, configure, broadcast):
    configure(BROADCAST_BYTES_KEY, broadcast)

    def make_section_rows(
        pattern: str, n_labelled: int, n_unwanted: int
    ) -> list[tuple]:
        labels = [True] * n_unwanted + [False] * (n_labelled - n_unwanted) + [None] * 6
        slugs = (generate_text(i, 3).replace(" ", "-") for i in range(len(labels)))
        return [
            (pattern, "https://" + pattern.format(i=i, slug=slug), labels[i])
            for i, slug in enumerate(slugs)
        ]

    expected = {
        ("a.org/news/{i}.html", 60, 6): ("/{blog..news}/{n}.html", ALLOW),
        ("a.org/blog/{i}.html", 60, 3): ("/{blog..news}/{n}.html", ALLOW),
        # Too few labels in either section alone, but enough once their parents are merged.
        ("a.org/news/print/{i}", 4, 4): ("/{blog..news}/print/{n}", BLOCK),
        ("a.org/blog/print/{i}", 4, 4): ("/{blog..news}/print/{n}", BLOCK),
        ("a.org/tag/{slug}/", 40, 39): ("/{search..tag}/*", BLOCK),
        ("a.org/search/{slug}x?q=1", 40, 38): ("/{search..tag}/*", BLOCK),
        ("a.org/help/{i:016}abcdef", 0, 0): ("/help/{id}", ALLOW),
        ("b.org/tag/{slug}", 30, 1): ("/tag/*", ALLOW),
        ("c.org/ad/{i}", 2, 2): ("/ad/{n}", ALLOW),
        ("d.org/a/b/c/d/e/f/g/{i}", 30, 30): ("/a/b/c/d/e/f/g/{n}", BLOCK),
        ("d.org/a/b/c/d/e/f/h/{i}", 30, 0): ("/a/b/c/d/e/f/h/{n}", ALLOW),
        ("e.org/x/{i}", 0, 0): ("/x/{n}", BLOCK),
    }
    pages_df = table(
        spark,
        "section string, url string, spam boolean",
        [row for key in expected for row in make_section_rows(*key)],
    )
    tied_rules = [UrlRule("e.org", "/", ALLOW), UrlRule("org", "/x/", BLOCK)]
    actual = filter_urls(pages_df, tied_rules, F.col("spam")).collect()
    assert {(row.section, row.template, row.verdict) for row in actual} == {
        (k[0], *v) for k, v in expected.items()
    }
    assert {row.purity for row in actual if "print" in row.url} == {(8 + 2) / (8 + 4)}


def test_template_tree_matches_recursive_reference_at_any_depth(spark):
    rng, urls = random.Random(0), []
    for _ in range(900):
        path = rng.choices("abcdefg", [30, 20, 10, 5, 1, 1, 1], k=rng.randrange(4))
        urls.append(
            (
                path,
                rng.choice(
                    [None, *[rng.random() < (0.95 if "b" in path[:2] else 0.1)] * 2]
                ),
            )
        )
    for depth in (4, 12, 300):
        urls += [
            ([*"y" * depth, kind, "z" * (i + 1)], kind == "spam")
            for kind in ("spam", "ham")
            for i in range(50)
        ]
    urls += [(["loop"] * depth, True) for depth in range(1, 200)]
    pages_df = table(
        spark,
        "url string, spam boolean",
        [("http://a.org/" + "/".join(path), is_spam) for path, is_spam in urls],
    )
    actual = filter_urls(pages_df, unwanted=F.col("spam")).collect()
    paths_by_leaf = defaultdict(set)
    for row in actual:
        paths_by_leaf[row.template, row.purity].add(row.path)
    expected = {
        frozenset("/" + "/".join(path) for path, _ in leaf): purity(leaf)
        for leaf in reference_template_groups(urls)
    }
    assert {
        frozenset(paths): leaf_purity
        for (_, leaf_purity), paths in paths_by_leaf.items()
    } == expected
    assert all(
        (row.verdict == BLOCK) == row.spam
        for row in actual
        if row.path.startswith("/y/")
    )


def test_labels_page_defects_and_blocks_defective_sections(spark, tmp_path):
    article = f"<article><p>{generate_text(0, 60)}</p></article>"
    sections = {
        "story": (
            f"<title>News</title><script>if (a && b || !c) {'!#$' * 90}</script><a href=/>Home</a>{article}",
            [],
        ),
        "print": (
            f"<META content='NOINDEX, follow' name=robots>{article}",
            ["no_index"],
        ),
        "gone": (f"<title>Page not found</title>{article}", ["dead_end"]),
        "blank": (f"<body>{' ' * 99}<!-- {article}", ["thin"]),
        "links": (
            article + f"<a href=/x><b>{generate_text(1, 9)}</b></a>" * 30,
            ["mostly_links"],
        ),
        "noise": (article.replace(" ", " ** "), ["garbled"]),
        "uncrawled": (None, None),
    }
    labelled_rows = label_pages(
        table(spark, "html string", [(html,) for html, _ in sections.values()])
    ).collect()
    assert [(row.html, row.defects) for row in labelled_rows] == list(sections.values())

    rows = [
        (name, i, html if i < 20 else None)
        for name, (html, _) in sections.items()
        for i in range(25)
    ]
    pages = [
        {"page_id": i, "url": f"https://site.org/{name}/{i}", "html": html}
        for name, i, html in rows
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    verdicts = {
        (row.path.split("/")[1], row.verdict)
        for row in queries.url_filters(spark, str(tmp_path)).collect()
    }
    assert verdicts == {
        (name, BLOCK if defects else ALLOW) for name, (_, defects) in sections.items()
    }


def test_report_is_empty_for_empty_input(spark, tmp_path):
    table(spark, "page_id long, url string, html string", []).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.url_filters(spark, str(tmp_path)).collect() == []


def test_report_applies_rules_without_python_udfs(spark, medium_dir, capsys):
    report_df = queries.url_filters(spark, medium_dir)
    assert_follows_rules(
        collect_sorted_records(report_df, "page_id"),
        [row["url"] for row in stored(medium_dir, "pages", "page_id")],
    )
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
