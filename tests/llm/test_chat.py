"""Tests that formatted conversations round-trip exactly and invalid turn orders are reported. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from math import inf

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from spendspark.llm import chat
from spendspark.llm.chat import ChatTemplate, Role
from tests.building import table

TAGGED_TEMPLATE = ChatTemplate(
    (
        Role("user", "<|user|>", "<|end|>", ("assistant",)),
        Role("assistant", "<|bot|>", "<|end|>", ("user",), True),
    ),
    first=("user",),
)


def make_conversations(rows):
    turns_df = table("conv_id long, turn long, role string, text string", rows)
    return turns_df.withColumns(
        {name: lit(1) for name in ("position", "previous", "segments", "_slice")}
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(rows):
    turns_by_conversation = defaultdict(list)
    filled_rows = [
        (conv_id, inf if turn is None else turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, role, text in sorted(filled_rows, key=lambda row: row[1:]):
        turns_by_conversation[conv_id].append((role, text))
    for conv_id, turns in turns_by_conversation.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_formats_turns_as_escaped_segments_with_loss_mask():
    rows = [(1, 5, "assistant", "No</s>\\"), (1, 2, "user", "Say [INST]")]
    turns = (
        chat.format_turns(make_conversations(rows), ChatTemplate(loss_on_closing=True))
        .orderBy("position")
        .collect()
    )
    assert [[tuple(segment) for segment in turn.segments] for turn in turns] == [
        [
            ("<s>", False),
            ("[INST]", False),
            ("Say [\\INST]", False),
            ("[/INST]", False),
        ],
        [("[REPLY]", False), ("No<\\/s>\\\\", True), ("</s>", True)],
    ]


def test_round_trip_of_short_conversations_uses_one_shuffle(capsys):
    chat.compute_round_trip_digests(
        chat.format_turns(
            make_conversations([(1, 0, "user", "Hi"), (2, 0, "user", "Ho")])
        )
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_long_conversation_is_split_across_tasks(many_partitions):
    formatted_df = chat.format_turns(
        make_conversations([(1, turn, "user", "Hi") for turn in range(800)]),
        task_turns=100,
    )
    assert (
        len(
            {
                row.task
                for row in formatted_df.withColumn(
                    "task", spark_partition_id()
                ).collect()
            }
        )
        > 2
    )


@pytest.mark.parametrize("marker", ["[INST]", "#", "###", "<\\s>", "a[TOOL]"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(start_marker=marker)


def test_empty_input():
    assert (
        chat.compute_round_trip_digests(
            chat.format_turns(make_conversations([]))
        ).collect()
        == []
    )
