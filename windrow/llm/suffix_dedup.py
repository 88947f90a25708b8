"""Exact substring deduplication: remove long passages that occur more than once.

A byte is removed if it lies in a substring of `min_bytes` bytes that also occurs at another position. `suffix_search`
finds these substrings by building a suffix array one bucket at a time, and their spans are joined back to the texts.
"""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from windrow.llm.batches import merge_spans, with_arrow_columns
from windrow.llm.columns import ROW_KEY_EXPRS, SPANS_TYPE, PassthroughColumns
from windrow.llm.suffix_search import BYTES, KEY_COLUMNS, WORDS, SuffixSearch
from windrow.operators.frames import derive, aggregate_by
from windrow.operators.lookup import LookupTable
from windrow.runtime import session_settings, ship_package

_REMOVAL_COLUMN_TYPES = {
    "n_bytes": "long",
    "n_removed": "long",
    "removed_spans": SPANS_TYPE,
    "kept_bytes": "binary",
}
_SHARED_COLUMN_TYPES = {"n_shared_words": "long", "shared_spans": SPANS_TYPE}

# Each search step is materialised, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_runs: int = 1024,
    shared_words: int | None = None,
) -> DataFrame:
    """Add `n_bytes`, `removed_spans` (merged byte ranges), `n_removed`, `kept_bytes` and `kept_text`.

    Every occurrence of a repeated passage is removed, within or across texts and including overlaps, so duplicate rows
    are emptied unless they are shorter than `min_bytes`. Null text is treated as empty, and empty input gives empty
    output. Texts are never truncated and must fit in task memory. A removal can split a multi-byte character, whose
    remaining bytes become U+FFFD in `kept_text`. `bucket_runs` limits how much a task sorts at once and does not
    affect the result.

    A passage of many short words can fall below `min_bytes`. Set `shared_words` to also report, without removing them,
    passages of that many words that occur in a text with a different id. This adds `shared_spans` (word ranges) and
    `n_shared_words`. Words are split on ASCII whitespace and compared by 32-bit hash.
    """
    min_lengths, output_types = {BYTES: min_bytes}, _REMOVAL_COLUMN_TYPES
    if shared_words is not None:
        min_lengths, output_types = (
            min_lengths | {WORDS: shared_words},
            output_types | _SHARED_COLUMN_TYPES,
        )
    search = SuffixSearch(min_lengths, bucket_runs)
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    ship_package(docs.sparkSession)
    keyed = derive(passthrough.rows, **dict(zip(KEY_COLUMNS, ROW_KEY_EXPRS.values())))
    texts = keyed.selectExpr(
        *KEY_COLUMNS, "key AS owner", "binary(text) AS content"
    ).filter("content IS NOT NULL")

    span_aggs = {
        f"ranges{kind}": f"collect_set(struct(start, stop)) FILTER (WHERE kind = {kind})"
        for kind in min_lengths
    }
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        with_spans = LookupTable(
            aggregate_by(search.repeats(texts), KEY_COLUMNS, **span_aggs),
            KEY_COLUMNS,
            grows=True,
        ).annotate(keyed)
    df = with_arrow_columns(
        with_spans,
        ["text", *span_aggs],
        _remove_duplicate_spans,
        ", ".join(map(" ".join, output_types.items())),
    )
    return passthrough.restore(
        derive(df, kept_text="make_valid_utf8(string(kept_bytes))"),
        *output_types,
        "kept_text",
    )


def _remove_duplicate_spans(
    texts: pa.Array, repeats: pa.Array, shared: pa.Array | None = None
) -> tuple:
    results = []
    for text, spans in zip(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist(), _merged(repeats)
    ):
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        kept_bytes = b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        results.append((len(text), len(text) - len(kept_bytes), spans, kept_bytes))
    if shared is None:
        return tuple(zip(*results))
    shared_spans = _merged(shared)
    return (
        *zip(*results),
        [sum(stop - start for start, stop in spans) for spans in shared_spans],
        shared_spans,
    )


def _merged(span_lists: pa.Array) -> list[list[tuple[int, int]]]:
    """Merge the overlapping or adjacent spans in each list."""
    spans = zip(
        *(bounds.to_numpy().tolist() for bounds in span_lists.flatten().flatten())
    )
    return [
        merge_spans(list(islice(spans, size)))
        for size in pc.list_value_length(span_lists).fill_null(0).to_pylist()
    ]
