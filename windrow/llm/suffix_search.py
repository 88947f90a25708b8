"""Find long repeated substrings with a suffix array that is built one bucket at a time.

Suffixes that start with the same substring are adjacent in the suffix array. The full array is never materialised:

1. Partition runs of suffixes into buckets by content (`suffix_buckets`). Only positions and hashes are stored.
2. Group identical runs into an equivalence class with up to two representatives, so duplicates cannot skew a bucket.
3. Fetch the representatives' bytes and sort each bucket with a difference cover (`difference_cover`). Matches apply to
   the whole class, and every repeat is verified by this sort. Runs overlap by nearly the match length, so small buckets
   that are close in a text share a partition key (`home`), and their runs are shuffled as a single segment.
4. Recursively split buckets with too many classes for one task (e.g. around a substring in millions of documents) using
   longer anchors. At the last level the anchor spans the full match length, so no bucket can be oversized.

Word-level matches are found alongside byte-level matches by encoding the same texts with one code per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest

from windrow.llm.batches import (
    to_binary_array,
    expand_ranges,
    offsets_to_parent_indices,
    split_ranges_by_size,
    to_byte_buffer,
    split_words,
)
from windrow.llm.difference_cover import PERIOD, SuffixSorter
from windrow.llm.suffix_buckets import compute_suffix_runs
from windrow.operators.frames import derive, over_clause, aggregate_by
from windrow.operators.lookup import LookupTable
from windrow.runtime import materialise, stored_meanwhile

BLOCK_BYTES = 1 << 19

# Match kinds and their symbol dtypes. The lowest bit of a bucket ID encodes its kind.
BYTES, WORDS = 0, 1
_SYMBOL_DTYPES = {BYTES: np.dtype("u1"), WORDS: np.dtype("<u4")}

# Buckets with at most _FEW_CLASSES classes are co-located if their first runs start in the same _HOME_SYMBOLS window.
_FEW_CLASSES, _HOME_SYMBOLS = 4, 4096

# A piece has `content` and an `owner`, and is keyed by two hashes. It is a whole text at level 0, then a class of runs.
KEY_COLUMNS = ["key", "check"]
_CLASS_COLUMNS = ["bucket", "digest"]
_RUN_COLUMNS = [*KEY_COLUMNS, "owner", "start", "suffixes", "times", *_CLASS_COLUMNS]
_SEGMENT_KEY_COLUMNS = ["home", "side", "owner"]
_SEGMENT_RUN_DTYPE = np.dtype(
    [("bucket", "i8"), ("digest", "i8"), ("start", "i4"), ("suffixes", "i4")]
)
_MATCH_COLUMNS = [*_CLASS_COLUMNS, "since", "until"]


@dataclass(frozen=True)
class SuffixSearch:
    """Search for byte sequences that occur at least twice and word sequences shared by at least two owners.

    `lengths` maps each kind to its match length. `bucket_runs` limits the number of classes sorted together.
    When `level` is above 0, the pieces are already encoded as symbols.
    """

    lengths: Mapping[int, int]
    bucket_runs: int
    level: int = 0

    def __post_init__(self):
        if any(
            length * _SYMBOL_DTYPES[kind].itemsize < 2 * PERIOD
            for kind, length in self.lengths.items()
        ):
            raise ValueError(
                f"a passage must have at least {2 * PERIOD} bytes or {PERIOD // 2} words"
            )

    def repeats(self, pieces_df: DataFrame) -> DataFrame:
        """Return the symbol ranges (`start`, `stop`) covered by repeats of each `kind` in each piece."""
        with stored_meanwhile(
            pieces_df.mapInArrow(self._deal, _build_long_schema(_RUN_COLUMNS))
        ) as bucketed_df:
            candidate_buckets_df = (
                aggregate_by(bucketed_df, ["bucket"], n="sum(times)")
                .filter("n > 1")
                .select("bucket")
            )
            runs_df = materialise(
                LookupTable(candidate_buckets_df, ["bucket"], grows=True).screen(
                    bucketed_df
                )
            )
        matched_runs_df = LookupTable(
            self._sort_classes(runs_df, pieces_df), _CLASS_COLUMNS, grows=True
        ).attach(runs_df)
        range_exprs = (
            "start + since AS start",
            "start + suffixes * (times - 1) + until AS stop",
        )
        return matched_runs_df.selectExpr(
            *KEY_COLUMNS, "bucket & 1 AS kind", *range_exprs
        )

    def _anchors(self, kind: int) -> int:
        return max(self.lengths[kind] * 3 // 4 // 16**self.level, 1)

    def _sort_classes(self, runs_df: DataFrame, pieces_df: DataFrame) -> DataFrame:
        """Return each class's matching ranges. If a class has several owners, its first and last runs differ in owner."""
        first_expr, last_expr = (
            f"struct(owner, key, check, {start} AS start, suffixes)"
            for start in ("start", "start + suffixes * (times - 1)")
        )
        representatives_expr = f"IF(sum(times) > 1, array(min({first_expr}), max({last_expr})), array(min({first_expr})))"
        classes_df = materialise(
            aggregate_by(runs_df, _CLASS_COLUMNS, chosen=representatives_expr)
        )
        is_oversized = (
            f"n_classes > {self.bucket_runs}"
            if max(map(self._anchors, self.lengths)) > 1
            else "false"
        )
        oversized_buckets = LookupTable(
            aggregate_by(classes_df, ["bucket"], n_classes="count(*)").filter(
                is_oversized
            ),
            ["bucket"],
        )
        classes_df = oversized_buckets.attach(classes_df, "left")

        segments_df = self._fetch(
            _assign_bucket_partitions(classes_df.filter("n_classes IS NULL")), pieces_df
        )
        partitions_df = aggregate_by(
            segments_df,
            ["home"],
            stretches="collect_set(struct(side, owner, content, runs))",
        )
        matches_df = partitions_df.mapInArrow(
            self._sort_homes, _build_long_schema(_MATCH_COLUMNS)
        )
        if oversized_buckets.table.isEmpty():
            return matches_df
        oversized_df = derive(
            classes_df.filter("n_classes IS NOT NULL"),
            home="xxhash64(bucket, digest) & -2 | bucket & 1",
        )
        run_pieces_df = self._fetch(oversized_df, pieces_df).mapInArrow(
            _segments_to_pieces,
            f"{_build_long_schema([*KEY_COLUMNS, 'side', 'owner'])}, content binary",
        )
        refined_matches_df = replace(self, level=self.level + 1).repeats(
            materialise(run_pieces_df.distinct().drop("side"))
        )
        return matches_df.union(refined_matches_df.drop("kind").distinct())

    def _fetch(self, classes_df: DataFrame, pieces_df: DataFrame) -> DataFrame:
        """Fetch the representatives as segments of `content` and `runs`, skipping pieces with no representative."""
        runs_df = classes_df.selectExpr(
            "home", *_CLASS_COLUMNS, "posexplode(chosen) AS (side, run)"
        ).select("*", "run.*")
        fields = ", ".join([*_SEGMENT_KEY_COLUMNS, *_SEGMENT_RUN_DTYPE.names])
        runs_lookup = LookupTable(
            aggregate_by(
                runs_df, KEY_COLUMNS, wanted=f"collect_list(struct({fields}))"
            ),
            KEY_COLUMNS,
            grows=True,
        )
        joined_df = runs_lookup.annotate(pieces_df.drop("owner"), "inner").select(
            "content", "wanted"
        )
        return joined_df.mapInArrow(
            self._cut_stretches,
            f"{_build_long_schema(_SEGMENT_KEY_COLUMNS)}, content binary, runs binary",
        )

    def _spelled(self, contents: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of all pieces and the offset of each piece."""
        if kind == WORDS and not self.level:
            words = split_words(contents)
            vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            return (
                np.fromiter(
                    map(xxh32_intdigest, vocab_bytes), _SYMBOL_DTYPES[WORDS]
                ).take(words.codes),
                words.offsets,
            )
        data, offsets = to_byte_buffer(contents)
        return data.view(_SYMBOL_DTYPES[kind]), offsets // _SYMBOL_DTYPES[kind].itemsize

    def _deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_into_blocks(batches):
            for kind, length in self.lengths.items():
                pieces = (
                    block.filter(block["key"].to_numpy() & 1 == kind)
                    if self.level
                    else block
                )
                runs = compute_suffix_runs(
                    *self._spelled(pieces["content"], kind), length, self._anchors(kind)
                )
                piece_indices, *run_columns = runs._replace(
                    bucket=runs.bucket & -2 | kind
                )
                yield pa.record_batch(
                    [
                        *pieces.select([*KEY_COLUMNS, "owner"])
                        .take(piece_indices)
                        .columns,
                        *run_columns,
                    ],
                    names=_RUN_COLUMNS,
                )

    def _cut_stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in _split_into_blocks(batches):
            requested_runs = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
            requested_runs = requested_runs.append_column(
                "piece", pc.list_parent_indices(block["wanted"])
            )
            requested_runs = requested_runs.sort_by(
                [
                    (name, "ascending")
                    for name in ("piece", *_SEGMENT_KEY_COLUMNS, "start")
                ]
            )
            for kind, length in self.lengths.items():
                if runs := requested_runs.filter(
                    requested_runs["home"].to_numpy() & 1 == kind
                ):
                    piece_indices, run_to_piece = np.unique(
                        runs["piece"].to_numpy(), return_inverse=True
                    )
                    symbols, offsets = self._spelled(
                        block["content"].take(piece_indices), kind
                    )
                    yield from _extract_segments(
                        runs,
                        symbols,
                        offsets[run_to_piece] + runs["start"].to_numpy(),
                        length,
                    )

    def _sort_homes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sort buckets in size-limited blocks, keeping each `home` partition within one block."""
        for batch in batches:
            for kind, length in self.lengths.items():
                partitions = batch["stretches"].filter(
                    batch["home"].to_numpy() & 1 == kind
                )
                sizes = pc.binary_length(
                    partitions.flatten().field("content")
                ).to_numpy()
                sizes = np.bincount(
                    pc.list_parent_indices(partitions).to_numpy(), sizes
                ).astype(np.int64)
                for block_slice in starmap(
                    slice, split_ranges_by_size(sizes, BLOCK_BYTES // 4)
                ):
                    yield _find_matching_ranges(
                        pa.RecordBatch.from_struct_array(
                            partitions[block_slice].flatten()
                        ),
                        kind,
                        length,
                    )


def _assign_bucket_partitions(classes_df: DataFrame) -> DataFrame:
    """Add the partition key `home` to the classes of non-oversized buckets, dropping buckets with only one run."""
    bucket_window = over_clause(["bucket"])
    count_exprs = {
        "n_classes": f"count(*) {bucket_window}",
        "n_runs": f"sum(size(chosen)) {bucket_window}",
    }
    counted_df = derive(
        classes_df, **count_exprs, first=f"min(chosen[0]) {bucket_window}"
    ).filter("n_runs > 1")
    shared_key_expr = f"xxhash64(first.key, first.check, first.start DIV {_HOME_SYMBOLS}) & -2 | bucket & 1"
    return derive(
        counted_df, home=f"IF(n_classes <= {_FEW_CLASSES}, {shared_key_expr}, bucket)"
    )


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch["content"]).to_numpy(), BLOCK_BYTES
        ):
            yield batch[start:stop]


def _extract_segments(
    runs: pa.RecordBatch, symbols: np.ndarray, starts: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Extract segments for the sorted runs, merging overlapping runs with the same `home`, `side` and `owner`."""
    stops = starts + runs["suffixes"].to_numpy() + length - 1
    keys = np.array([runs[name].to_numpy() for name in _SEGMENT_KEY_COLUMNS], np.int64)
    is_segment_start = np.append(
        True, np.diff(keys).any(axis=0) | (starts[1:] >= stops[:-1])
    )
    first_run_indices = np.flatnonzero(is_segment_start)
    segment_starts = starts[first_run_indices]
    segment_stops = np.maximum.reduceat(stops, first_run_indices)
    run_records = np.rec.fromarrays(
        [runs[name].to_numpy() for name in _SEGMENT_RUN_DTYPE.names], _SEGMENT_RUN_DTYPE
    )
    run_records["start"] = starts - segment_starts[is_segment_start.cumsum() - 1]
    packed_runs = to_binary_array(
        np.frombuffer(run_records, np.uint8),
        np.append(first_run_indices, len(runs)) * _SEGMENT_RUN_DTYPE.itemsize,
    )
    for block_slice in starmap(
        slice, split_ranges_by_size(segment_stops - segment_starts, BLOCK_BYTES)
    ):
        contents = pa.array(
            [
                symbols[start:stop].tobytes()
                for start, stop in zip(
                    segment_starts[block_slice], segment_stops[block_slice]
                )
            ]
        )
        columns = [
            *keys[:, first_run_indices[block_slice]],
            contents,
            packed_runs[block_slice].cast(pa.binary()),
        ]
        yield pa.record_batch(columns, names=[*_SEGMENT_KEY_COLUMNS, "content", "runs"])


def _unpack_segment_runs(segments: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked runs of all segments and the segment index of each run."""
    packed_runs, offsets = to_byte_buffer(segments["runs"])
    return packed_runs.view(_SEGMENT_RUN_DTYPE), offsets_to_parent_indices(
        offsets // _SEGMENT_RUN_DTYPE.itemsize
    )


def _segments_to_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert single-run segments to pieces keyed by the run's class."""
    for batch in batches:
        runs, _ = _unpack_segment_runs(batch)
        payload = batch.select(["side", "owner", "content"])
        yield pa.record_batch(
            [runs["bucket"], runs["digest"], *payload.columns],
            names=[*KEY_COLUMNS, *payload.schema.names],
        )


def _find_matching_ranges(
    segments: pa.RecordBatch, kind: int, length: int
) -> pa.RecordBatch:
    """Return the ranges of each class's first representative whose suffixes match a suffix from another source."""
    (data, offsets), (runs, run_to_segment) = to_byte_buffer(
        segments["content"]
    ), _unpack_segment_runs(segments)
    width = _SYMBOL_DTYPES[kind].itemsize
    buckets = np.unique(runs["bucket"], return_inverse=True)[1]
    run_starts = offsets[run_to_segment] // width + runs["start"]
    suffix_to_run, positions = expand_ranges(run_starts, run_starts + runs["suffixes"])
    order, ties = SuffixSorter(data, length * width).sort(
        positions * width, buckets[suffix_to_run]
    )

    source_ids = (
        segments["owner"].to_numpy().repeat(np.diff(offsets))[order]
        if kind == WORDS
        else np.arange(len(order))
    )
    is_repeated = np.zeros(len(data), bool)
    is_repeated[order] = _flag_cross_source_ties(ties, source_ids)
    is_first = segments["side"].to_numpy()[run_to_segment] == 0
    matches = np.flatnonzero(is_repeated[positions * width] & is_first[suffix_to_run])
    bounds = np.flatnonzero(
        np.diff(matches + suffix_to_run[matches], prepend=-2, append=-2) != 1
    )
    starts = matches[bounds[:-1]]
    ends = matches[bounds[1:] - 1]
    matched_runs = suffix_to_run[starts]
    ranges = (
        positions[starts] - run_starts[matched_runs],
        positions[ends] - run_starts[matched_runs] + length,
    )
    return pa.record_batch(
        [runs["bucket"][matched_runs], runs["digest"][matched_runs], *ranges],
        names=_MATCH_COLUMNS,
    )


def _flag_cross_source_ties(ties: np.ndarray, source_ids: np.ndarray) -> np.ndarray:
    """Flag suffix array entries whose group of tied suffixes spans more than one source."""
    group_ids = np.cumsum(~ties)
    is_cross_source = np.zeros(len(ties) + 1, bool)
    is_cross_source[group_ids[ties & (source_ids != np.roll(source_ids, 1))]] = True
    return is_cross_source[group_ids]


def _build_long_schema(names: list[str]) -> str:
    return ", ".join(f"`{name}` long" for name in names)
