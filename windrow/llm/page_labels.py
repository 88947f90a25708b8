"""Detect low-quality crawled pages from their HTML to produce labels for their URLs, using only Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.llm.columns import PassthroughColumns
from windrow.operators.frames import derive

# Unclosed elements and comments match to the end of the page, so that no pattern has to rescan it.
_HIDDEN_CONTENT_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_LINK_PATTERN = r"(?is)<a\s.*?(?:</a\s*>|\z)"
_TAGS_AND_SPACE_PATTERN = r"(?:<[^<>]*+>|\s)++"
_NO_INDEX_PATTERN = r"(?i)<meta\s(?=[^<>]*\brobots\b)[^<>]*\bnoindex\b"
_NON_CONTENT_TITLE_PATTERN = r"(?i)<title>[^<]*\b(not found|access denied|log ?in|sign ?in|search results|domain (is )?for sale)\b"

# SQL predicates that flag an unwanted page, based on its `html`, its `visible` text and its non-link text (`unlinked`).
DEFECT_CONDITIONS = {
    "no_index": f"html RLIKE r'{_NO_INDEX_PATTERN}'",
    "dead_end": f"length(visible) < 1000 AND html RLIKE r'{_NON_CONTENT_TITLE_PATTERN}'",
    "thin": "length(unlinked) < 40",
    "mostly_links": "3 * length(unlinked) < length(visible)",
    "garbled": "20 * regexp_count(visible, '[!#$%&*|]') > length(visible)",
}


def label_pages(pages: DataFrame) -> DataFrame:
    """Add `defects`, the names of the `DEFECT_CONDITIONS` that `html` matches, and `unwanted`, true if there are any.

    Both columns are null when `html` is null. Empty pages are labelled `thin`. Long pages are never truncated.
    """
    passthrough = PassthroughColumns(pages, "html")
    df = derive(
        passthrough.rows,
        shown=f"regexp_replace(html, r'{_HIDDEN_CONTENT_PATTERN}', ' ')",
    )
    html_exprs = {
        "visible": "shown",
        "unlinked": f"regexp_replace(shown, r'{_LINK_PATTERN}', ' ')",
    }
    df = derive(
        df,
        **{
            name: f"regexp_replace({expr}, r'{_TAGS_AND_SPACE_PATTERN}', ' ')"
            for name, expr in html_exprs.items()
        },
    )
    defects_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in DEFECT_CONDITIONS.items()
    )
    df = derive(
        df, defects=f"IF(html IS NULL, NULL, array_compact(array({defects_sql})))"
    )
    return passthrough.restore(
        derive(df, unwanted="array_size(defects) > 0"), "defects", "unwanted"
    )
