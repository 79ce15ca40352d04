"""Tests for prefix-target expansion. All conversations are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from lendcurve.llm.chat import (
    ChatTemplate,
    conversation_digests,
    expand_replies,
    extract_loss_text,
)
from tests.llm import corpus
from tests.support.compare import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", reserved=())]


def test_example_includes_prior_turns_and_limits_loss_to_reply(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "a</s>"),
        ("user", "and?"),
        ("assistant", "b"),
    ]
    turns = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    first, second = sorted(expand_replies(turns).collect())
    assert first.text == (
        "<|im_start|>user<|im_sep|>hi<|im_end|><|im_start|>assistant<|im_sep|>a<\\/s><|im_end|>"
    )
    assert second.text.startswith(first.text)
    assert [e.text[e.loss_start : e.loss_end] for e in (first, second)] == [
        "a<\\/s>",
        "b",
    ]


@pytest.mark.parametrize("template", TEMPLATES)
def test_adversarial_text_round_trips_in_long_conversations(spark, capsys, template):
    rng = Random(16)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "[",
        "|>",
        "$1",
        "\n",
        "😀",
        "a",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(length)
        ]
        for length in (1, 2, 3, 5, 8, 150)
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    examples = expand_replies(spark.createDataFrame(rows, TURNS_SCHEMA), template)
    parsed_df = examples.select(
        "conv_id", template.read_turns(col("text")), extract_loss_text(template)
    )
    expected = [
        (conv_id, turns[: n + 1], text if role == "assistant" else "")
        for conv_id, turns in enumerate(conversations)
        for n, (role, text) in enumerate(turns)
        if role == "assistant" or n == len(turns) - 1
    ]
    assert_same_rows(parsed_df, expected)
    assert not re.search(
        "Python|Pandas|Arrow|Join", corpus.get_query_plan(examples, capsys)
    )


def test_conversation_digests_handle_edge_case_rows(spark):
    long_text = "é" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (2, 0, "user", "unanswered"),
        (None, 0, "assistant", long_text),
    ]
    turns = corpus.with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))

    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    first_transcript = "\n\nassistant\na\nassistant\na\nassistant\nb\nuser\nlast\n"
    assert_same_rows(
        conversation_digests(expand_replies(turns)).drop("formatted_chars"),
        [
            (1, 5, digest(first_transcript), 3, digest("aab"), 4),
            (2, 1, digest("user\nunanswered\n"), 0, digest(""), 1),
            (
                None,
                1,
                digest(f"assistant\n{long_text}\n"),
                len(long_text),
                digest(long_text),
                1,
            ),
        ],
    )


@pytest.mark.parametrize("control", ["#", "a\\b", "<<SYS>>"])
def test_template_rejects_unescapable_control_tokens(control):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(control,))


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(
        expand_replies(spark.createDataFrame([], TURNS_SCHEMA))
    ).isEmpty()
