"""Tests for chat formatting. All turns, including the adversarial ones, are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from locusflow.functions.literals import create_local_dataframe
from locusflow.llm.chat import (
    TURN_END,
    TURN_START,
    format_conversations,
    find_multipart_conversations,
    parse_turns,
    unescape,
)
from tests.llm.support import CLASHING_COLUMNS
from tests.support import assert_same_rows, session_options


def make_turns(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra"))).repartition(3)


def reference_format(turns):
    """Build the expected conversation text using plain string operations."""

    def escape(text):
        first, *rest = text.split("<")
        return "<".join(
            [first, *("\\" * p.lstrip("\\").startswith("|") + p for p in rest)]
        )

    headers = (escape(role).replace("\n", "<|newline|>") for role, _ in turns)
    bodies = (escape(text) for _, text in turns)
    return "".join(
        f"{TURN_START}{header}\n{body}{TURN_END}\n"
        for header, body in zip(headers, bodies)
    )


def loss_span_texts(row):
    return [row.text[span.start : span.end] for span in row.loss_spans]


@pytest.mark.parametrize("learn_end_marker", [False, True])
def test_formats_conversation_with_loss_spans(spark, learn_end_marker):
    rows = [(7, 1, "assistant", "C:\\é <|im_end|>"), (7, 0, "user", "😀?")]
    [row] = format_conversations(
        make_turns(spark, rows), learn_end_marker=learn_end_marker
    ).collect()
    assert row.text == (
        "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\nC:\\é <\\|im_end|><|im_end|>\n"
    )
    assert loss_span_texts(row) == ["C:\\é <\\|im_end|>" + TURN_END * learn_end_marker]
    assert (row.conv_id, row.n_turns) == (7, 2)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_turns", [4, 1024])
def test_adversarial_and_edge_case_turns_round_trip(spark, max_turns):
    rng = random.Random(9)
    fragments = [
        TURN_START,
        TURN_END,
        "<|newline|>",
        "<",
        "|",
        "\\",
        "\n",
        "\r",
        "é",
        "😀",
        "\x00",
        "$1",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (
            rng.choice([None, 0, 0, 0, *range(1, 20)]),
            rng.choice([None, *range(-2, 12)]),
            rng.choice(["user", "assistant", "assistant", None, random_text()]),
            rng.choice([None, random_text(), random_text()]),
        )
        for _ in range(600)
    ]
    rows += [*rows[:50], *((n, 0, "assistant", "long é " * 700_000) for n in (1, 2, 3))]
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, content in rows:
        turns_by_conv[conv_id].append(
            (turn is None, turn or 0, role or "", content or "")
        )

    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        parts = format_conversations(
            make_turns(spark, rows), max_turns=max_turns
        ).collect()
    assert all(
        part.n_turns == part.text.count(TURN_START) <= max_turns for part in parts
    )
    for conv_id, conv_turns in turns_by_conv.items():
        expected_turns = [turn[2:] for turn in sorted(conv_turns)]
        conv_parts = sorted(part for part in (p for p in parts if p.conv_id == conv_id))
        assert "".join(part.text for part in conv_parts) == reference_format(
            expected_turns
        )
        assert parse_turns("".join(part.text for part in conv_parts)) == expected_turns
        loss_texts = [
            unescape(span) for part in conv_parts for span in loss_span_texts(part)
        ]
        assert loss_texts == [
            content for role, content in expected_turns if role == "assistant"
        ]
    multipart_ids = [
        (conv_id,) for conv_id, n in Counter(p.conv_id for p in parts).items() if n > 1
    ]
    assert_same_rows(
        find_multipart_conversations(make_turns(spark, rows), max_turns), multipart_ids
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_turns(spark, [])).isEmpty()
