"""Apply vectorised functions to columns in size-bounded Arrow batches, plus the array helpers they share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from windrow.llm.columns import PassthroughColumns
from windrow.runtime import ship_package

BATCH_BYTES = 1 << 20

# Lookup table indexed by byte value: false for ASCII whitespace (space, and tab through carriage return).
IS_NON_WHITESPACE = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` in an Arrow UDF.

    `compute` takes one Arrow array per input column and returns the output columns in schema order. Each call receives
    about `batch_bytes` of the first input, which must be a string or binary column. Only input columns leave the JVM.
    """
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            sizes = pc.binary_length(arrays[0]).fill_null(0).to_numpy()
            for start, stop in split_ranges_by_size(sizes, batch_bytes):
                columns = compute(*(array[start:stop] for array in arrays))
                typed_arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(typed_arrays, fields=fields)

    # Mark the UDF as nondeterministic, or the optimiser would re-evaluate it for every filter on its result.
    compute_udf = F.arrow_udf(compute_batches, output_schema).asNondeterministic()
    passthrough = PassthroughColumns(df, *input_cols)
    result_df = passthrough.rows.withColumn("computed", compute_udf(*input_cols))
    return passthrough.restore(
        result_df.withColumns(
            {name: result_df.computed[name] for name in output_schema.names}
        ),
        *output_schema.names,
    )


def split_ranges_by_size(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges of roughly equal total size, each exceeding `limit` by at most one item."""
    offsets = sizes_to_offsets(sizes)
    n_ranges = max(1, -(-int(offsets[-1]) // limit))
    boundaries = np.searchsorted(
        offsets, np.arange(n_ranges) * (offsets[-1] / n_ranges)
    )
    return pairwise(np.unique(np.append(boundaries, len(sizes))).tolist())


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two parallel arrays: the source range indices and the values."""
    offsets = sizes_to_offsets(stops - starts)
    parent_indices = offsets_to_parent_indices(offsets)
    return (
        parent_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[parent_indices],
    )


def merge_spans(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words of a batch: `codes` index into `vocabulary`, and text i starts at `offsets[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray = IS_NON_WHITESPACE
) -> TokenizedBatch:
    """Split texts into maximal runs of bytes for which the `is_word_byte` lookup is true. Nulls yield no words."""
    data, text_offsets = to_byte_buffer(texts)
    in_word = is_word_byte[data]
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[text_offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    encoded = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
    return TokenizedBatch(
        encoded.dictionary.cast(pa.large_string()), encoded.indices.to_numpy(), offsets
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment between consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])
