"""Detect benchmark contamination in training documents using Wu-Manber multi-pattern search.

The patterns are sliding word windows (n-grams) over the benchmark items, with each word treated as one symbol. A shift
table keyed by the hash of the last few words skips positions where no pattern can end. When the shift is zero, that
hash selects a bucket of patterns, a prefix hash narrows the candidates, and a word-by-word comparison confirms a match.

Documents are searched map-side and never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from windrow.llm.batches import (
    expand_ranges,
    merge_spans,
    split_words,
    with_arrow_columns,
)
from windrow.llm.columns import SPANS_TYPE, PassthroughColumns, ascii_lower
from windrow.operators.frames import derive
from windrow.runtime import materialise

# Word characters are digits, lowercase ASCII letters and anything non-ASCII. Defined as a regex and a byte lookup table.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_IS_WORD_BYTE = np.isin(
    np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
)

_MATCH_SCHEMA = f"n_words long, hit_spans {SPANS_TYPE}, item_ids array<string>"
_LANE_WORDS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Search `text` for every window of `window_words` consecutive words in `benchmark` (item_id, text).

    Adds `n_words`, `hit_spans` (half-open word ranges covered by matches), `n_hit` (their total length), `item_ids`
    (matched ids as sorted strings) and `contaminated`. Matching ignores ASCII case and punctuation. An item shorter
    than `window_words` forms one window. Null and empty texts have no words in either input. Items that share an id are
    listed once, and an item with a null id matches but isn't listed. Texts of any length are searched in full and must
    fit in a task.

    Windows are broadcast in shards of about `shard_bytes`; a larger benchmark takes one pass per shard.
    """
    windows = materialise(_extract_windows(benchmark, window_words))
    total_bytes = windows.selectExpr(
        "sum(octet_length(concat_ws(' ', window, item_id)))"
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    passthrough = PassthroughColumns(docs, "text")
    df = derive(
        passthrough.rows,
        hit_spans=f"CAST(array() AS {SPANS_TYPE})",
        item_ids="CAST(array() AS array<string>)",
    )
    for shard in range(n_shards):
        index = _WindowIndex(
            windows.filter(
                f"pmod(xxhash64(window, item_id), {n_shards}) = {shard}"
            ).toArrow()
        )
        df = _search_index(
            materialise(df) if shard else df,
            docs.sparkSession.sparkContext.broadcast(index),
        )
    df = derive(
        df,
        n_hit="aggregate(hit_spans, 0L, (total, span) -> total + span.stop - span.start)",
        contaminated="size(hit_spans) > 0",
    )
    return passthrough.restore(
        df, "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving the input columns."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        find_contamination(passthrough.rows, benchmark, window_words).filter(
            "NOT contaminated"
        )
    )


class WuManber:
    """Shift table and suffix buckets for distinct, equal-length patterns, given as the rows of a symbol matrix."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(3, (self.length + 1) // 2)
        max_shift = self.length - self._block + 1
        self._slot_bits = min(24, (len(patterns) * max_shift).bit_length() + 4)
        self._shifts = np.full(1 << self._slot_bits, min(max_shift, 255), np.uint8)
        for stop in range(self._block, self.length + 1):
            self._shifts[self._slots(patterns[:, stop - self._block : stop])] = min(
                self.length - stop, 255
            )
        keys = self._bucket_keys(patterns)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start offset and pattern index. The text is split into lanes to vectorise the scan."""
        if len(symbols) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = np.lib.stride_tricks.sliding_window_view(symbols, self.length)
        cursors = np.arange(0, len(windows), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(windows))
        candidate_starts = []
        while len(cursors):
            shifts = self._shifts[self._slots(windows[cursors, -self._block :])]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        starts = np.concatenate(candidate_starts)
        keys = self._bucket_keys(windows[starts])
        candidate_indices, key_indices = expand_ranges(
            np.searchsorted(self._keys, keys),
            np.searchsorted(self._keys, keys, "right"),
        )
        starts = starts[candidate_indices]
        pattern_ids = self._by_bucket[key_indices]
        is_match = (windows[starts] == self.patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks) >> np.uint64(64 - self._slot_bits)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Build keys with the suffix bucket in the high bits and the prefix hash in the low bits."""
        prefix_hashes = _hash_rows(windows[:, : -self._block]) >> np.uint64(32)
        return self._slots(windows[:, -self._block :]) << np.uint64(32) | prefix_hashes


class _WindowIndex:
    """Index with one matcher per window length, so a single short item doesn't reduce the shifts for all others."""

    def __init__(self, windows: pa.Table):
        distinct_windows = windows.group_by("window").aggregate([("item_id", "list")])
        words = split_words(distinct_windows["window"].combine_chunks(), _IS_WORD_BYTE)
        self._codes = {
            word: code for code, word in enumerate(words.vocabulary.to_pylist())
        }
        self._items = distinct_windows["item_id_list"].combine_chunks()
        lengths = np.diff(words.offsets)
        self._searches = []
        for length in np.unique(lengths):
            window_ids = np.flatnonzero(lengths == length)
            self._searches.append(
                (
                    WuManber(
                        words.codes[words.offsets[window_ids, None] + np.arange(length)]
                    ),
                    window_ids,
                )
            )

    def search(
        self, texts: pa.Array, previous_spans: pa.Array, previous_item_ids: pa.Array
    ) -> tuple:
        """Return each text's word count, plus its matched spans and item ids merged with those of previous shards."""
        words = split_words(pc.ascii_lower(texts), _IS_WORD_BYTE)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        symbols = np.array(
            [self._codes.get(word, -1) for word in vocabulary], np.int32
        )[words.codes]
        spans = [
            [(span["start"], span["stop"]) for span in row_spans]
            for row_spans in previous_spans.to_pylist()
        ]
        matches: set[tuple[int, int]] = set()
        for matcher, window_ids in self._searches:
            starts, pattern_ids = matcher.occurrences(symbols)
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            in_bounds = starts + matcher.length <= words.offsets[rows + 1]
            for row, start in zip(
                rows[in_bounds].tolist(),
                (starts - words.offsets[rows])[in_bounds].tolist(),
            ):
                spans[row].append((start, start + matcher.length))
            matches.update(
                zip(
                    rows[in_bounds].tolist(),
                    window_ids[pattern_ids[in_bounds]].tolist(),
                )
            )
        item_ids = [set(ids) for ids in previous_item_ids.to_pylist()]
        for row, window_id in matches:
            item_ids[row].update(self._items[window_id].as_py())
        return (
            np.diff(words.offsets),
            list(map(merge_spans, spans)),
            [sorted(ids - {None}) for ids in item_ids],
        )


def _extract_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    words_expr = (
        f"regexp_extract_all({ascii_lower('text')}, r'{_WORD_PATTERN}', 0) AS words"
    )
    items = PassthroughColumns(benchmark, "item_id", "text").rows.selectExpr(
        "string(item_id) AS item_id", words_expr
    )
    starts_expr = f"sequence(0, greatest(size(words) - {window_words}, 0))"
    # Avoid `slice`, which would copy the item's entire word array for every window.
    window_expr = f"concat_ws(' ', {', '.join(f'get(words, start + {i})' for i in range(window_words))})"
    windows = items.selectExpr(
        "item_id",
        f"explode(transform({starts_expr}, start -> {window_expr})) AS window",
    )
    return windows.filter("window != ''").distinct()


def _search_index(df: DataFrame, index: Broadcast[_WindowIndex]) -> DataFrame:
    return with_arrow_columns(
        df,
        ["text", "hit_spans", "item_ids"],
        lambda *batch: index.value.search(*batch),
        _MATCH_SCHEMA,
    )


def _hash_rows(symbols: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(symbols), np.uint64)
    for column in symbols.T:
        hashes = (hashes + column.astype(np.uint64)) * _HASH_MULTIPLIER
    return hashes
