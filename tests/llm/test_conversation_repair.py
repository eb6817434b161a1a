"""Test conversation repair against an exhaustive search of edit scripts. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from civitally.llm.conversation_repair import (
    ROW_BYTES,
    build_conversation_reports,
    repair_conversations,
    get_repaired_turns,
)
from civitally.llm.edit_lattice import REMOVED, EditCosts, EditLattice
from tests.frames import assert_rows, frame, get_query_plan
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.plain_repair import (
    brute_force_repair,
    reference_report,
    tabulated_repair,
)

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
TEXTS = [
    "Hello.",
    "Why?",
    "No!\n",
    "cut of",
    "fin. \t",
    "語。",
    "ok. ",
    "",
    " \v\r",
    None,
]


def make_rows_and_faults(turns):
    faults = [
        "blank" if turn == REMOVED else "truncated" if turn.isupper() else None
        for turn in turns
    ]
    return [
        (index, turn.lower(), str(index)) for index, turn in enumerate(turns)
    ], faults


def generate_conversation(conv_id, size, seed):
    rng = random.Random(seed)
    turns = [None, *range(size + 2)]
    texts = [*TEXTS, *(f"Line {i}." for i in range(3 * size))]
    return [
        (conv_id, rng.choice(turns), rng.choice(ROLES), rng.choice(texts))
        for _ in range(size)
    ]


def expected_reports(rows):
    rows_by_conv_id = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_conv_id[conv_id].append(row)
    return [
        (conv_id, *reference_report(conv_rows))
        for conv_id, conv_rows in rows_by_conv_id.items()
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3])
def test_search_finds_minimum_cost_edit_script(size):
    for turns in map(
        "".join, product("suaoU-" if size == 3 else "suaoSUAO-", repeat=size)
    ):
        expected = brute_force_repair(*make_rows_and_faults(turns))
        assert EditLattice(turns, EditCosts()).cheapest() == expected[:2], turns
        assert tabulated_repair(*make_rows_and_faults(turns)) == expected


def test_search_breaks_ties_in_long_conversations():
    rng = random.Random(0)
    for _ in range(300):
        turns = "".join(
            rng.choices(rng.choice(["ua", "uU", "suaoSUAO-"]), k=rng.randrange(40))
        )
        assert (
            EditLattice(turns, EditCosts()).cheapest()
            == tabulated_repair(*make_rows_and_faults(turns))[:2]
        ), turns


def test_edit_costs_determine_repair():
    assert EditLattice("uua", EditCosts()).cheapest() == (3, "KIKK")
    assert EditLattice("uua", EditCosts(delete=2)).cheapest() == (2, "DKK")
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)


def test_edge_case_repairs_match_reference(spark):
    rows = [
        row
        for conv_id in range(150)
        for row in generate_conversation(conv_id, 1 + conv_id % 9, conv_id)
    ]
    rows += [
        *generate_conversation(None, 6, -1),
        (-5, 0, "user", generate_text(1, 300_000)),
        (-5, 1, "assistant", " " * 100_000),
    ]
    turns_df = with_conflicting_columns(
        frame(spark, CONVERSATION_SCHEMA, *rows)
    ).withColumns({"weight": F.lit(0), "copy": F.lit(None)})
    reports_df = build_conversation_reports(
        repair_conversations(turns_df.repartition(3))
    )
    assert_rows(reports_df, expected_reports(rows))


@pytest.mark.parametrize("piece_rows", [1, 12])
def test_chunked_repair_matches_whole_conversation_repair(spark_at_scale, piece_rows):
    rows = [
        row
        for conv_id in range(8)
        for row in generate_conversation(conv_id, 2 + 4 * conv_id, conv_id)
    ]
    rows += [
        *generate_conversation(None, 200, -1),
        *[(9, 0, "user", "Again.")] * 60,
        (9, 1, "assistant", "Yes."),
    ]
    chunks_df = repair_conversations(
        frame(spark_at_scale, CONVERSATION_SCHEMA, *rows),
        piece_bytes=piece_rows * ROW_BYTES,
    )
    assert_rows(build_conversation_reports(chunks_df), expected_reports(rows))
    assert (
        chunks_df.selectExpr("max(length(replace(audit, 'I')))").first()[0]
        <= piece_rows
    )


def test_returns_repaired_turns_with_single_shuffle(spark):
    rows = [
        (0, "system", "Brief!"),
        (2, "tool", "Hi."),
        (3, "assistant", "Yes?"),
        (4, "user", " "),
        (5, "user", "?"),
    ]
    chunks_df = repair_conversations(
        frame(spark, CONVERSATION_SCHEMA, *((1, *row) for row in rows))
    )
    expected = [rows[0], (2, "user", "Hi."), rows[2], rows[4], (None, "assistant", "")]
    assert_rows(
        get_repaired_turns(chunks_df),
        [(1, 0, position, *row) for position, row in enumerate(expected)],
    )
    assert (
        get_query_plan(build_conversation_reports(chunks_df)).count(") Exchange") == 1
    )


def test_empty_input_returns_no_reports(spark):
    assert (
        build_conversation_reports(
            repair_conversations(frame(spark, CONVERSATION_SCHEMA))
        ).collect()
        == []
    )
