"""Test conversation repair against a reference search, with and without chunking. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table
from tests.llm.plain_repair import hash_transcript, reference_repair
from windrow.llm.conversations import FAN_IN, repair_conversations, hash_transcripts
from windrow.llm.turn_alignment import (
    TRANSITION_CODES,
    abbreviated_options,
    chain,
    options,
)
from windrow.runtime import BROADCAST_BYTES_KEY

SCHEMA = "conv_id long, turn long, role string, text string"
MARKS = ["u-", "a-", "s-", "x-", "uT", "aT", "sT", "xT", "uB"]


def repair_by_alignment(marks: list[str], chunk_size: int) -> tuple:
    chunks = [
        "".join(marks[start : start + chunk_size])
        for start in range(0, len(marks), chunk_size)
    ]
    return min(
        chain(
            [
                options(chunk, i == 0, i == len(chunks) - 1)
                for i, chunk in enumerate(chunks)
            ]
        )
    )[:2]


def repair_by_encoded_audits(marks: list[str], chunk_size: int) -> tuple:
    chunks = [
        "".join(marks[start : start + chunk_size])
        for start in range(0, len(marks), chunk_size)
    ]
    audits, chunk_options = zip(
        *(
            abbreviated_options(chunk, i == 0, i == len(chunks) - 1)
            for i, chunk in enumerate(chunks)
        )
    )
    best = min(chain(chunk_options))
    return best.cost, "".join(
        chunk_audits[TRANSITION_CODES.index(code)]
        for chunk_audits, code in zip(audits, best.audit, strict=True)
    )


def repair_by_search(marks: list[str]) -> tuple:
    rows = [
        (0, i, role, {"-": f"{i}.", "T": f"{i}", "B": ""}[fault])
        for i, (role, fault) in enumerate(marks)
    ]
    return reference_repair(rows)[0][0][-2:]


@pytest.mark.parametrize(
    ("marks", "expected"),
    [
        ("s- u- a-", (0, "KKK")),
        ("u-", (2, "KI")),
        ("uT", (3, "D")),
        ("s-", (3, "D")),
        ("u- u-", (2, "KR")),
        ("u- u- a-", (2, "KIKK")),
        ("u- aB u- a-", (5, "KDIKK")),
        ("uB s- u- a-", (3, "DKKK")),
        ("a- u-", (4, "IKKI")),
    ],
)
def test_repairs_match_hand_computed_values(marks, expected):
    assert (
        repair_by_alignment(marks.split(), 32)
        == repair_by_search(marks.split())
        == expected
    )


def test_all_short_conversations_get_optimal_repair():
    for length in range(1, 5):
        for marks in product(MARKS, repeat=length):
            assert (
                repair_by_alignment(marks, 32)
                == repair_by_alignment(marks, 1)
                == repair_by_encoded_audits(marks, 1)
                == repair_by_search(marks)
            )


@pytest.mark.parametrize("noise", [0.1, 1.0])
def test_long_conversation_repair_is_independent_of_chunk_size(noise):
    rng = random.Random(0)
    for length in range(5, 60, 3):
        marks = [
            rng.choice(MARKS) if rng.random() < noise else MARKS[i % 2]
            for i in range(length)
        ]
        assert {repair_by_alignment(marks, size) for size in (3, 16, 100)} == {
            repair_by_search(marks)
        }
        assert {
            repair_by_encoded_audits(marks, size) for size in (1, 2, 3, 16, 100)
        } == {repair_by_search(marks)}


@pytest.mark.parametrize(
    ("piece_turns", "gathered", "broadcast"), [(32, 256, 1 << 24), (3, 0, 0), (2, 5, 0)]
)
def test_report_turns_and_hashes_match_reference(
    spark, configure, piece_turns, gathered, broadcast
):
    configure(BROADCAST_BYTES_KEY, broadcast)
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "tool", "", None]
    texts = [
        "Hi.",
        "Why?",
        "No! \t\n",
        "cut off",
        "é…",
        "",
        " \x0b\x0c\r",
        "\xa0",
        None,
        "a:b\nc.",
    ]
    rows = [
        tuple(map(rng.choice, (range(120), [None, *range(9)], roles, texts)))
        for _ in range(600)
    ]
    rows += [
        (
            200,
            2 * i,
            rng.choice(roles) if i % 9 == 0 else roles[i % 2],
            f"Turn {i % 290}.",
        )
        for i in range(300)
    ]
    rows += [(201, 0, "user", "Again.")] * 70 + [
        (None, 1, "user", "Whose?"),
        (None, None, None, None),
    ]
    rows += [
        (202, i, "user", "long " * 200_000 + suffix)
        for i, suffix in enumerate(["a.", "b.", "a."])
    ]
    expected = reference_repair(rows)

    repair = repair_conversations(table(spark, SCHEMA, rows), piece_turns, gathered)
    assert {row[0]: row[1:] for row in repair.report.collect()} == {
        conv_id: reference[0] for conv_id, reference in expected.items()
    }
    turns = {conv_id: [] for conv_id in expected}
    for row in sorted(repair.turns.collect(), key=lambda row: row.position):
        assert (row.position, row.n_turns) == (
            len(turns[row.conv_id]),
            len(expected[row.conv_id][1]),
        )
        turns[row.conv_id].append((row.role, row.text))
    assert turns == {conv_id: reference[1] for conv_id, reference in expected.items()}
    assert dict(hash_transcripts(repair.turns).collect()) == {
        conv_id: hash_transcript(messages)
        for conv_id, messages in turns.items()
        if messages
    }


def test_repair_merges_chunks_across_three_levels(spark):
    rng, n_turns = random.Random(2), FAN_IN**2 + 5
    marks = [
        rng.choice(MARKS) if rng.random() < 0.3 else MARKS[i % 2]
        for i in range(n_turns)
    ]
    rows = [
        (7, i, role, {"-": f"{i}.", "T": f"{i}", "B": ""}[fault])
        for i, (role, fault) in enumerate(marks)
    ]
    cost, audit = repair_by_alignment(marks, 8)
    texts = iter(row[-1] for row in rows)
    expected_edits = [(edit, "" if edit == "I" else next(texts)) for edit in audit]

    repair = repair_conversations(table(spark, SCHEMA, rows), piece_turns=1)
    assert repair.report.select("cost", "audit").collect() == [(cost, audit)]
    turns = (
        repair.turns.orderBy("position")
        .selectExpr("position", "struct(upper(left(edit, 1)), text)")
        .collect()
    )
    assert turns == list(enumerate(turn for turn in expected_edits if turn[0] != "D"))


@pytest.mark.parametrize("gathered_turns", [256, 0])
def test_extra_columns_are_preserved_and_null_for_inserted_turns(spark, gathered_turns):
    conflicting_names = [
        "conversation",
        "said",
        "row_no",
        "n_rows",
        "piece",
        "due",
        "_slice",
        "a.b",
        "own",
        "is_large",
    ]
    df = table(
        spark,
        SCHEMA,
        [(1, 4, "user", "One?"), (1, 5, "user", "Two."), (1, 9, "user", "Three?")],
    )
    df = df.withColumn("unsortable", F.expr("map('k', turn)"))
    wide_df = df.select(
        "*", *(F.lit("own").alias(name) for name in [*conflicting_names, "EDIT"])
    )
    turns_df = repair_conversations(wide_df, gathered_turns=gathered_turns).turns
    assert turns_df.columns == [
        *df.columns,
        *conflicting_names,
        "position",
        "n_turns",
        "edit",
    ]
    assert sorted(turns_df.collect(), key=lambda row: row.position) == [
        (1, 4, "user", "One?", {"k": 4}, *["own"] * 10, 0, 4, "keep"),
        (1, None, "assistant", "", None, *[None] * 10, 1, 4, "insert"),
        (1, 5, "user", "Two.", {"k": 5}, *["own"] * 10, 2, 4, "keep"),
        (1, 9, "assistant", "Three?", {"k": 9}, *["own"] * 10, 3, 4, "rerole"),
    ]


def test_hashes_are_independent_of_partitioning_and_row_order(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = [
        (conv_id, i, ["user", "assistant"][i % 2], f"Turn {i} of {conv_id}.")
        for conv_id in range(30)
        for i in range(conv_id % 9)
    ]
    expected = {
        conv_id: hash_transcript(reference[1])
        for conv_id, reference in reference_repair(rows).items()
    }
    turns_df = repair_conversations(table(spark, SCHEMA, rows)).turns
    for df in (
        turns_df,
        turns_df.repartition(3, "position"),
        turns_df.orderBy("conv_id", F.desc("position")),
    ):
        assert sorted(hash_transcripts(df).collect()) == sorted(expected.items())


def test_empty_input_returns_empty_results(spark):
    repair = repair_conversations(table(spark, SCHEMA, []))
    assert (
        repair.report.collect()
        == repair.turns.collect()
        == hash_transcripts(repair.turns).collect()
        == []
    )
