"""Tests for chat templates and turn order validation. All turns are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clickloom.llm.chat import format_chats, loss_text, assemble_conversations
from clickloom.llm.chat_template import INSTRUCTION_TEMPLATE, TurnFormat
from tests.llm.samples import (
    assert_native_plan,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_rows

COLUMNS = "conv_id long, turn long, role string, text string"


def test_segments_use_template_loss_flags(spark):
    rows = [
        (1, 9, "assistant", "A & B"),
        (1, 5, "user", "</s>?"),
        (1, 0, "system", None),
    ]
    roles = INSTRUCTION_TEMPLATE.roles | {
        "assistant": TurnFormat("", "</s>", learn_text=True, learn_closing=True)
    }
    turns_df = make_documents_df(spark, rows, COLUMNS)
    template = replace(INSTRUCTION_TEMPLATE, roles=roles)
    formatted_df = format_chats(
        with_clashing_columns(turns_df, "section", "turns"), template
    )
    assert_native_plan(formatted_df)
    (row,) = formatted_df.collect()
    assert row.text == "<s>[SYSTEM][/SYSTEM][INST]&7;?[/INST]A &0; B</s>"
    assert [segment.text for segment in row.segments if segment.loss] == [
        "A &0; B",
        "</s>",
    ]
    assert (row.states, row.is_valid, row.is_complete) == (
        ["instructed", "asked", "answered"],
        True,
        True,
    )


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_conversations_round_trip_and_are_validated_across_parts(spark, part_turns):
    rng = random.Random(0)
    role_names = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool[TEXT]&",
        "n": None,
    }
    fragments = [*INSTRUCTION_TEMPLATE.controls, "&", "&0;", "&1;", "1;"]
    fragments += ["[", "INST]", "<", "/s>", "\n", "\U0001f600", "a"]
    role_sequences = [
        "".join(rng.choices("suatn", [1, 5, 5, 1, 1], k=rng.randint(1, 6)))
        for _ in range(200)
    ]
    role_sequences += ["sua", "suaua", "uaua", "uauu", "uaaua", "ua" * 1500]
    conversations = {
        i
        or None: [
            (
                role_names[role],
                "".join(rng.choices(fragments, k=rng.randint(0, 6))) or None,
            )
            for role in roles
        ]
        for i, roles in enumerate(role_sequences)
    }
    conversations[1][0] = (conversations[1][0][0], "long &" * 100_000)
    rows = [
        (conv_id, i - 2, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    parts_df = format_chats(
        make_documents_df(spark, rows, COLUMNS), part_turns=part_turns
    )
    assert parts_df.agg(F.max(F.size("states"))).first()[0] <= part_turns
    parsed_columns = [
        INSTRUCTION_TEMPLATE.parse(F.col("text")),
        loss_text(F.col("segments")),
    ]
    actual = (
        assemble_conversations(parts_df)
        .select("conv_id", *parsed_columns, "is_valid", "is_complete")
        .collect()
    )
    expected = [
        (
            conv_id,
            [(role or "", text or "") for role, text in turns],
            "".join(text or "" for role, text in turns if role == "assistant"),
            bool(re.fullmatch("s?(ua)*u?", roles)),
            bool(re.fullmatch("s?(ua)+", roles)),
        )
        for (conv_id, turns), roles in zip(conversations.items(), role_sequences)
    ]
    assert_rows(
        [(row[0], list(map(tuple, row[1])), *row[2:]) for row in actual], expected
    )


def test_duplicate_and_null_turn_numbers_sort_deterministically(spark):
    rows = [
        (1, None, "assistant", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    result_df = assemble_conversations(
        format_chats(make_documents_df(spark, rows, COLUMNS))
    )
    assert_rows(
        result_df.select("text", "is_valid"),
        [("<s>[INST]a[/INST][INST]a[/INST][INST]b[/INST]z</s>", False)],
    )


@pytest.mark.parametrize("begin", ["</s>", "<&>", "1>", "[INST", "]x", "aba"])
def test_rejects_ambiguous_template(begin):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, begin=begin)
