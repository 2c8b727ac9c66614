"""Tests for chat formatting, using round trips and a reference state machine. All turns are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df
from tests.support.frames import assert_same_rows, plan, read_rows, collect_tuples
from tierwatch.llm import queries
from tierwatch.llm.chat import (
    CHATML,
    format_conversations,
    format_parts,
    parse_turns,
    validate_conversations,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = replace(
    CHATML, turn_start="[", role_end=": ", turn_end="]", escape="\\"
)


def expected_validation(roles) -> tuple[str, int]:
    state = "new"
    for turn_idx, role in enumerate(roles):
        if not (state := CHATML.transitions[state].get(role)):
            return "out_of_order", turn_idx
    return "complete" if state == "answered" else "unfinished", len(roles)


def test_sample_conversations_round_trip_without_python_udfs(spark, sample):
    expected = []
    for conv_id, rows in groupby(
        sorted(read_rows(sample, "conversations")), lambda row: row[0]
    ):
        turns = [row[2:] for row in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                len(transcript) + 22 * len(turns),
            )
        )
    digests = queries.conversation_digests(
        queries.read_table(spark, sample, "conversations")
    )
    assert_same_rows([row[:6] for row in collect_tuples(digests)], expected)
    assert "Python" not in plan(digests)


def test_formats_segments_with_loss_mask(spark):
    turns_df = create_documents_df(
        spark, [(1, 1, "assistant", "Hello"), (1, 0, "user", "Hi")], TURNS_SCHEMA
    )
    (row,) = format_conversations(
        turns_df, replace(CHATML, loss_on_turn_end=True)
    ).collect()
    assert (
        row.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [
        "Hello",
        "<|im_end|>",
    ]


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.escaped_strings,
        *"0123 <|",
        "<|im_",
        "end|>",
        "assistant",
        "😀",
    ]
    rows = [
        (
            n // 3,
            n % 3,
            *("".join(rng.choices(fragments, k=size)) for size in (n % 4, 6)),
        )
        for n in range(900)
    ]
    formatted_df = format_conversations(
        create_documents_df(spark, rows, TURNS_SCHEMA), template
    )
    parsed_rows = formatted_df.select(
        "conv_id", "formatted", parse_turns(F.col("formatted"), template)
    ).collect()
    assert (
        sorted(
            (conv_id, turn_idx, *turn)
            for conv_id, _, turns in parsed_rows
            for turn_idx, turn in enumerate(turns)
        )
        == rows
    )
    assert all(
        text.count(template.turn_start) == text.count(template.turn_end) == 3
        for _, text, _ in parsed_rows
    )


@pytest.mark.parametrize("turns_per_part", [1, 3, 1000])
def test_role_sequence_validation_is_independent_of_part_size(spark, turns_per_part):
    role_sequences = [
        roles
        for size in range(1, 6)
        for roles in product(["system", "user", "assistant", "tool"], repeat=size)
    ]
    rows = [
        (n, turn_idx - 2, role, "")
        for n, roles in enumerate(role_sequences)
        for turn_idx, role in enumerate(roles)
    ]
    result_df = validate_conversations(
        create_documents_df(spark, rows[::-1], TURNS_SCHEMA),
        turns_per_part=turns_per_part,
    )
    assert sorted(collect_tuples(result_df)) == [
        (n, len(roles), *expected_validation(roles))
        for n, roles in enumerate(role_sequences)
    ]


def test_handles_nulls_duplicates_long_text_and_empty_input(spark):
    long_text = "x" * 1_000_000
    rows = [
        (None, None, "user", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        (None, 1, None, None),
    ]
    formatted_df = format_conversations(
        create_documents_df(
            spark, [*rows, *[(1, 0, "user", long_text)] * 2], TURNS_SCHEMA
        )
    )
    parsed_df = formatted_df.select(
        "conv_id", "status", parse_turns(F.col("formatted"))
    ).orderBy("conv_id")
    assert [
        (conv_id, status, list(map(tuple, turns)))
        for conv_id, status, turns in parsed_df.collect()
    ] == [
        (
            None,
            "out_of_order",
            [("", ""), ("user", "a"), ("user", "b"), ("user", "last")],
        ),
        (1, "out_of_order", [("user", long_text)] * 2),
    ]
    assert (
        collect_tuples(
            format_conversations(create_documents_df(spark, [], TURNS_SCHEMA))
        )
        == []
    )


def test_long_conversation_is_formatted_across_partitions(spark, as_if_large):
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role"
    )
    parts = collect_tuples(
        format_parts(turns_df.withColumn("text", F.lit("x"))).select(
            "n_turns", F.spark_partition_id()
        )
    )
    assert {size for size, _ in parts} == {1000} and len(
        {partition_id for _, partition_id in parts}
    ) > 4
    assert collect_tuples(validate_conversations(turns_df)) == [
        (1, 20_000, "complete", 20_000)
    ]


def test_rejects_template_with_ambiguous_escape():
    with pytest.raises(ValueError):
        replace(CHATML, escape="|")
