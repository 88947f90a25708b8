"""Line-level deduplication: remove boilerplate, such as menus and footers, that appears in many documents.

Lines are exploded, normalised and hashed, and only the hashes are shuffled to count documents. The positions to drop
are then joined back to their documents, which are rebuilt in place. Documents with no dropped lines are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.llm.columns import ROW_KEY_EXPRS, PassthroughColumns, ascii_lower
from windrow.operators.frames import derive, aggregate_by
from windrow.operators.lookup import LookupTable, attach
from windrow.runtime import materialise

_LINES_EXPR = r"split(coalesce(text, ''), '\n')"
_WHITE_SPACE = r"' \t\n\u000B\u000C\r'"

# Use two differently seeded hashes, because a single 64-bit hash would collide across a trillion lines.
_LINE_HASH_EXPRS = {"line_hash": "xxhash64(key)", "line_check": "xxhash64(1, key)"}


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Add `kept_text`, the original line count `n_lines`, `n_dropped` and the zero-based positions `dropped_lines`.

    Lines are compared after trimming ASCII whitespace and lower-casing A to Z. A normalised line with at least
    `min_length` characters that occurs in at least `min_documents` documents is kept only for the largest doc_id.

    A null or empty text counts as one empty line and yields an empty string. Rows that share a doc_id count as one
    document. Rows with a null doc_id are not counted and lose all common lines. Each text must fit in task memory.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed_df = derive(passthrough.rows, **ROW_KEY_EXPRS)
    lines_df = materialise(_hash_lines(keyed_df, min_length))
    counts_df = aggregate_by(
        lines_df,
        list(_LINE_HASH_EXPRS),
        n_documents="count(DISTINCT doc_id)",
        keeper="max(doc_id)",
    )
    common_df = counts_df.filter(f"n_documents >= {min_documents}").drop("n_documents")
    duplicates_df = attach(lines_df, common_df, list(_LINE_HASH_EXPRS)).filter(
        "NOT doc_id <=> keeper"
    )
    positions_df = aggregate_by(
        duplicates_df,
        list(ROW_KEY_EXPRS),
        dropped_lines="sort_array(collect_set(position))",
    )

    df = LookupTable(positions_df, list(ROW_KEY_EXPRS)).annotate(keyed_df)
    df = derive(df, lines=_LINES_EXPR, dropped_lines="coalesce(dropped_lines, array())")
    kept_positions = "array_except(sequence(0, size(lines) - 1), dropped_lines)"
    df = derive(
        df,
        kept_text=rf"array_join(transform({kept_positions}, position -> lines[position]), '\n')",
        n_lines="bigint(size(lines))",
        n_dropped="bigint(size(dropped_lines))",
    )
    return passthrough.restore(df, "kept_text", "n_lines", "n_dropped", "dropped_lines")


def deduplicate_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    min_words_left: int = 0,
) -> DataFrame:
    """Remove common lines from `text` and update `n_chars` if present, keeping the columns of `docs`.

    A document is filtered out only if it had lines removed and fewer than `min_words_left` words remain.
    """
    updates = {
        "text": "kept_text",
        **({"n_chars": "length(kept_text)"} if "n_chars" in docs.columns else {}),
    }
    passthrough = PassthroughColumns(docs, "doc_id", *updates)
    keep_condition = (
        rf"n_dropped = 0 OR kept_text RLIKE r'\A(?:\s*+\S++){{{min_words_left}}}'"
    )
    df = drop_common_lines(passthrough.rows, min_documents, min_length).filter(
        keep_condition
    )
    return passthrough.restore(
        derive(
            df,
            **{
                name: f"IF(n_dropped > 0, {expr}, {name})"
                for name, expr in updates.items()
            },
        )
    )


def _hash_lines(keyed_df: DataFrame, min_length: int) -> DataFrame:
    lines_df = keyed_df.selectExpr(
        "doc_id", *ROW_KEY_EXPRS, f"posexplode({_LINES_EXPR}) AS (position, line)"
    )
    long_lines_df = derive(lines_df, line=f"btrim(line, {_WHITE_SPACE})").filter(
        f"length(line) >= {min_length}"
    )
    hashed_df = derive(
        derive(long_lines_df, key=ascii_lower("line")), **_LINE_HASH_EXPRS
    )
    return hashed_df.drop("line", "key")
