"""Repair chat transcripts to fit chat templates: an optional system turn followed by user/assistant pairs.

Spark sorts the turns and flags their defects. The alignment (`turn_alignment`) sees only a two-character mark per turn,
in segments of bounded length. A small conversation is aggregated into one row, so its text is shuffled only once. A
large conversation's turns and segments are distributed across tasks. Their repair options are combined by tree
reduction, encoded as one transition code per segment, and the selected codes are joined back to the segments. Only the
report, whose audit is a single string, collects per-turn data into one row: about three characters per turn.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.llm.batches import to_byte_buffer, with_arrow_columns
from windrow.llm.columns import PassthroughColumns
from windrow.llm.turn_alignment import (
    BLANK,
    DELETE,
    DUPLICATE,
    INSERT,
    TRANSITION_CODES,
    SOUND,
    TRUNCATED,
    RepairOption,
    abbreviated_options,
    chain,
    options,
)
from windrow.operators.blocks import columns_ddl
from windrow.operators.frames import derive, aggregate_by
from windrow.operators.lookup import LookupTable, attach
from windrow.operators.ordering import number_rows, running_totals
from windrow.runtime import materialise, ship_package, estimate_task_count

# Maximum bytes of text collected into a single row.
MAX_COLLECTED_BYTES = 1 << 20

# Maximum number of segments whose options are combined in a single row.
FAN_IN = 64

# Trimming scans the whole text, so skip it when the text already ends in terminal punctuation.
_LAST_CHAR_EXPR = r"""CASE WHEN text LIKE '%.' THEN '.' WHEN text LIKE '%?' THEN '?' WHEN text LIKE '%!' THEN '!'
                           ELSE right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM coalesce(text, '')), 1) END"""
_OPTIONS_TYPE = (
    "array<struct<cost: long, audit: string, before: string, after: string>>"
)


class RepairResult(NamedTuple):
    """The `report`, with one row per conversation, and the repaired `turns`."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, piece_turns: int = 32, gathered_turns: int = 256
) -> RepairResult:
    """Apply the minimum-cost repair to each conversation in `turns` (`conv_id`, `turn`, `role`, `text`).

    Roles are identified by their first letter: s, u or a. A turn is flagged with the first defect that applies: blank
    if it contains only ASCII whitespace, duplicate if an earlier turn has the same role and text, and truncated if it
    doesn't end in one of `.!?`. Blank and duplicate turns are always deleted. Deleting a turn costs 3, inserting an
    empty turn 2, changing a role to user or assistant 2, and keeping a truncated turn 1.

    The report contains `conv_id`, the `gaps` in the turn numbers, the `blank`, `duplicate` and `truncated` counts, the
    number of `illegal` role transitions, the `cost`, and the `audit`, an edit script of Delete, Insert, Keep and Rerole
    operations. Cost ties go to the audit that sorts first. The repaired turns contain the input columns, the new
    zero-based `position`, the conversation's `n_turns`, and the `edit` applied. An inserted turn has only `conv_id`,
    `role` and an empty `text`.

    Turns are sorted by number, nulls first, with ties broken by role, the first 256 characters, then a hash. Duplicate
    rows are reduced to one. A null text is blank, a null role is unknown, and rows with a null `conv_id` form one
    conversation. Texts of any length are compared in full using a 128-bit hash, and must fit in a task. Empty input
    yields two empty DataFrames. `piece_turns` limits the turns per alignment segment and `gathered_turns` the turns
    collected into one row; neither affects the result.
    """
    passthrough = PassthroughColumns(turns, "conv_id", "turn", "role", "text")
    keyed = derive(passthrough.rows, conversation="struct(conv_id)")
    is_large_expr = f"count(*) > {gathered_turns} OR sum(octet_length(text)) > {MAX_COLLECTED_BYTES}"
    large_lookup = LookupTable(
        aggregate_by(keyed, ["conversation"], is_large=is_large_expr).where("is_large"),
        ["conversation"],
    )
    if large_lookup.table.isEmpty():
        report, repaired = _repair_small_conversations(keyed, piece_turns)
    else:
        flagged = large_lookup.attach(keyed, "left")
        small = _repair_small_conversations(
            flagged.where("is_large IS NULL").drop("is_large"), piece_turns
        )
        large = _repair_large_conversations(
            flagged.where("is_large").drop("is_large"), piece_turns
        )
        report = small.report.unionByName(large.report)
        repaired = small.turns.unionByName(large.turns)
    return RepairResult(
        report, passthrough.restore(repaired, "position", "n_turns", "edit")
    )


def hash_transcripts(repaired: DataFrame) -> DataFrame:
    """Compute the `sha256` of the repaired turns for each `conv_id`, serialised as `role:text` lines.

    A transcript that is contiguous and ordered within one batch is hashed map-side. The lines of all other transcripts
    are shuffled by `conv_id` and hashed incrementally.
    """
    ship_package(repaired.sparkSession)
    schema = StructType.fromDDL(
        f"{columns_ddl(repaired, ['conv_id', 'position'])}, line binary, sha256 string"
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_digest(rows: Iterable[dict]) -> str:
        hasher = hashlib.sha256()
        for row in rows:
            if row.get("sha256"):
                return row["sha256"]
            hasher.update(row["line"])
        return hasher.hexdigest()

    def hash_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, sizes = _find_consecutive_turn_runs(batch)
            is_complete, (data, offsets) = sizes == batch["n_turns"].to_numpy()[
                starts
            ], to_byte_buffer(batch["line"])
            spans = zip(
                offsets[starts[is_complete]], offsets[(starts + sizes)[is_complete]]
            )
            digests = pa.array(
                [hashlib.sha256(data[start:stop]).hexdigest() for start, stop in spans],
                pa.string(),
            )
            complete = batch.take(starts[is_complete])
            partial = batch.filter(~is_complete.repeat(sizes))
            yield pa.record_batch(
                [*complete.columns[:2], pa.nulls(len(complete), pa.binary()), digests],
                arrow_schema,
            )
            yield pa.record_batch(
                [
                    *partial.columns[:2],
                    partial["line"],
                    pa.nulls(len(partial), pa.string()),
                ],
                arrow_schema,
            )

    def hash_reduce_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transcripts = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        results = (
            {"conv_id": conv_id, "sha256": compute_digest(rows)}
            for conv_id, rows in transcripts
        )
        while chunk := list(islice(results, 4096)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    line_expr = r"binary(IF(position > 0, '\n', '') || role || ':' || text) AS line"
    partly_hashed = repaired.selectExpr(
        "conv_id", "position", "n_turns", line_expr
    ).mapInArrow(hash_map_side, schema)
    ordered = partly_hashed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return ordered.mapInArrow(hash_reduce_side, schema).select("conv_id", "sha256")


def _find_consecutive_turn_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive turns from the same conversation."""
    ids = batch["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    starts = np.flatnonzero(
        (np.diff(ids, prepend=-1) != 0)
        | (np.diff(batch["position"].to_numpy(), prepend=0) != 1)
    )
    return starts, np.diff(starts, append=len(batch))


def _repair_small_conversations(turns: DataFrame, piece_turns: int) -> RepairResult:
    """Repair conversations of bounded size by collecting each into one row, with its turns in the `own` array."""

    def align(conversations: pa.Array) -> tuple:
        repairs = (
            min(chain(_get_options_by_segment(marks, piece_turns)))
            for marks in conversations.to_pylist()
        )
        return tuple(
            zip(
                *(
                    (repair.cost, repair.audit, _get_source_indices(repair.audit))
                    for repair in repairs
                )
            )
        )

    turn_fields = ", ".join(
        [*turns.drop("conversation", "conv_id").columns, "said", "ending"]
    )
    partitioned = _add_turn_hash_and_ending(turns).repartition(
        estimate_task_count(turns), "conversation"
    )
    grouped = aggregate_by(
        partitioned, ["conversation"], own=f"collect_list(struct({turn_fields}))"
    )
    order_expr = "sort_array(transform(own, (t, i) -> struct(t.turn, t.role, left(t.text, 256), t.said, i AS place))).place"
    mark_expr = _mark_expr(
        "t.role", "t.ending", is_repeat="array_position(own.said, t.said) <= i"
    )
    marked = derive(
        derive(grouped, own=f"transform({order_expr}, place -> own[place])"),
        marks=f"array_join(transform(own, (t, i) -> {mark_expr}), '')",
        gaps=_gap_count_expr(
            "array_min(own.turn)",
            "array_max(own.turn)",
            "size(array_distinct(array_compact(own.turn)))",
        ),
    )
    audits = materialise(
        with_arrow_columns(
            marked, ["marks"], align, "cost long, audit string, sources array<long>"
        )
    )
    slots = audits.selectExpr(
        "*", "size(sources) AS n_turns", "posexplode(sources) AS (position, row_no)"
    )
    aligned = slots.selectExpr(
        "conversation",
        "n_turns",
        "position",
        "row_no",
        "inline(array(get(own, int(row_no))))",
    )
    return RepairResult(
        _build_report(audits), _build_repaired_turns(aligned, turns.columns)
    )


def _repair_large_conversations(turns: DataFrame, piece_turns: int) -> RepairResult:
    """Repair conversations of any size, keeping one row per turn."""
    keyed = derive(
        _add_turn_hash_and_ending(turns),
        opening="left(text, 256)",
        serial="monotonically_increasing_id()",
    )
    numbered = number_rows(
        keyed, ["conversation"], ["turn", "role", "opening", "said", "serial"]
    )
    segments = materialise(
        _select_min_cost_audits(
            materialise(_align_segments(_mark_turns(numbered), piece_turns))
        )
    )
    concat_exprs = {
        name: _ordered_concat_expr(name, by="piece") for name in ("marks", "audit")
    }
    audits = aggregate_by(segments, ["conversation"], cost="max(cost)", **concat_exprs)
    gaps = aggregate_by(
        numbered,
        ["conversation"],
        gaps=_gap_count_expr("min(turn)", "max(turn)", "count(DISTINCT turn)"),
    )
    aligned = _slots(segments, piece_turns).join(
        numbered, ["conversation", "row_no"], "left"
    )
    return RepairResult(
        _build_report(audits.join(gaps, "conversation")),
        _build_repaired_turns(aligned, turns.columns),
    )


def _add_turn_hash_and_ending(turns: DataFrame) -> DataFrame:
    return derive(
        turns,
        said="struct(xxhash64(role, text), xxhash64(1, role, text))",
        ending=_LAST_CHAR_EXPR,
    )


def _mark_expr(role: str, last_char: str, is_repeat: str) -> str:
    defect_expr = f"""CASE WHEN {last_char} = '' THEN '{BLANK}' WHEN {is_repeat} THEN '{DUPLICATE}'
                     WHEN {last_char} IN ('.', '!', '?') THEN '{SOUND}' ELSE '{TRUNCATED}' END"""
    return (
        f"IF(left({role}, 1) IN ('s', 'u', 'a'), left({role}, 1), 'x') || {defect_expr}"
    )


def _gap_count_expr(min_turn: str, max_turn: str, n_distinct: str) -> str:
    return f"IF({min_turn} IS NULL, 0, try_subtract(bigint({max_turn}), {min_turn}) - {n_distinct} + 1)"


def _mark_turns(numbered: DataFrame) -> DataFrame:
    """Add each turn's `mark` (role initial and defect code) and drop its text."""
    turns = numbered.selectExpr(
        "conversation", "row_no", "n_rows", "said", "ending", "left(role, 1) AS initial"
    )
    hash_counts = aggregate_by(
        turns, ["conversation", "said"], first_no="min(row_no)", n="count(*)"
    )
    joined = attach(
        turns, hash_counts.where("n > 1").drop("n"), ["conversation", "said"], "left"
    )
    return derive(
        joined, mark=_mark_expr("initial", "ending", is_repeat="row_no > first_no")
    )


def _ordered_concat_expr(column: str, by: str) -> str:
    return f"array_join(sort_array(collect_list(struct({by}, {column}))).{column}, '')"


def _align_segments(marked: DataFrame, piece_turns: int) -> DataFrame:
    """Return each segment's `marks`, candidate `audits`, and the `options` that reference them by transition code."""

    def align(*columns: pa.Array) -> tuple:
        return tuple(
            zip(*map(abbreviated_options, *(column.to_pylist() for column in columns)))
        )

    partitioned = derive(marked, piece=f"row_no DIV {piece_turns}").repartition(
        estimate_task_count(marked), "conversation", "piece"
    )
    boundary_flags = {
        "is_first": "min(row_no) = 0",
        "is_last": "max(row_no) = max(n_rows) - 1",
    }
    segments = aggregate_by(
        partitioned,
        ["conversation", "piece"],
        marks=_ordered_concat_expr("mark", by="row_no"),
        **boundary_flags,
    )
    return with_arrow_columns(
        segments,
        ["marks", *boundary_flags],
        align,
        f"audits array<string>, options {_OPTIONS_TYPE}",
    ).drop(*boundary_flags)


def _select_min_cost_audits(segments: DataFrame) -> DataFrame:
    """Return each segment's `marks`, its `audit` in the minimum-cost repair, and that repair's total `cost`."""

    def chain_option_groups(groups: pa.Array) -> list:
        parsed = (
            json.loads(group, object_hook=lambda fields: RepairOption(**fields))
            for group in groups.to_pylist()
        )
        return [list(map(chain, parsed))]

    keys = ["conversation", "piece"]
    chained = segments
    max_segment_id = segments.selectExpr("max(piece)").first()[0]
    ordered_options_expr = (
        "to_json(sort_array(collect_list(struct(place, options))).options)"
    )
    while max_segment_id:
        rekeyed = chained.selectExpr(
            "conversation", "options", "piece AS place", f"piece DIV {FAN_IN} AS piece"
        )
        grouped = aggregate_by(rekeyed, keys, bundle=ordered_options_expr)
        chained = with_arrow_columns(
            grouped, ["bundle"], chain_option_groups, f"options {_OPTIONS_TYPE}"
        )
        max_segment_id //= FAN_IN
    best_repairs = chained.selectExpr(
        "conversation", "inline(array(array_min(options)))"
    )
    transitions = best_repairs.selectExpr(
        "conversation", "cost", "posexplode(split(audit, '')) AS (piece, letter)"
    )
    audit_expr = f"element_at(audits, instr('{TRANSITION_CODES}', letter)) AS audit"
    return segments.join(transitions, keys).selectExpr(
        *keys, "marks", "cost", audit_expr
    )


def _slots(segments: DataFrame, piece_turns: int) -> DataFrame:
    """Return each output `position` with `n_turns` and its source `row_no`, as in `_get_source_indices`."""
    turn_counts = segments.selectExpr(
        "conversation", "piece", "audit", f"length(replace(audit, '{DELETE}')) AS new"
    )
    totals = running_totals(turn_counts, ["conversation"], ["piece"], ["new"])
    edits = totals.selectExpr(
        "*", "posexplode(split(audit, '')) AS (step, edit)"
    ).where(f"edit <> '{DELETE}'")
    with_positions = derive(
        edits,
        position=f"int(new_before + length(replace(left(audit, step), '{DELETE}')))",
    )
    source_index_expr = (
        f"piece * {piece_turns} + length(replace(left(audit, step), '{INSERT}'))"
    )
    row_no_expr = f"IF(edit = '{INSERT}', -1 - position, {source_index_expr}) AS row_no"
    return with_positions.selectExpr(
        "conversation", "int(new_total) AS n_turns", "position", row_no_expr
    )


def _get_options_by_segment(marks: str, piece_turns: int) -> list[list[RepairOption]]:
    starts = range(0, len(marks), 2 * piece_turns)
    return [
        options(marks[start : start + starts.step], start == 0, start == starts[-1])
        for start in starts
    ]


def _get_source_indices(audit: str) -> np.ndarray:
    """Return each output turn's source index. Inserted turns get distinct negative indices to avoid a hot key."""
    edits = np.frombuffer(audit.encode(), np.uint8)
    indices = (
        np.where(
            edits == ord(INSERT),
            -np.arange(len(edits)),
            np.cumsum(edits != ord(INSERT)),
        )
        - 1
    )
    return indices[edits != ord(DELETE)]


def _build_report(audits: DataFrame) -> DataFrame:
    defect_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return audits.selectExpr(
        "conversation.conv_id",
        "gaps",
        *(
            f"bigint(regexp_count(marks, '{code}')) AS {name}"
            for name, code in defect_codes.items()
        ),
        "length(marks) DIV 2 - 1 - regexp_count(marks, '[sa].(?=u)|u.(?=a)') AS illegal",
        "cost",
        "audit",
    )


def _build_repaired_turns(aligned: DataFrame, columns: list[str]) -> DataFrame:
    """Build the output turns. A repaired conversation ends with the assistant, so roles are assigned from the end."""
    expected_role = "CASE WHEN (n_turns - position) % 2 = 0 THEN 'user' WHEN position = 0 THEN 'system' ELSE 'assistant' END"
    role_matches = "left(role, 1) = left(due, 1)"
    repaired = derive(
        derive(aligned, due=expected_role),
        conv_id="conversation.conv_id",
        role=f"IF({role_matches}, role, due)",
        text="coalesce(text, '')",
        edit=f"CASE WHEN row_no < 0 THEN 'insert' WHEN {role_matches} THEN 'keep' ELSE 'rerole' END",
    )
    return repaired.select(*columns, "position", "n_turns", "edit")
