"""Test conversation formatting and parsing. All turns are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from tablewright.llm.chat import (
    fingerprint_conversations,
    format_conversations,
    parse_turns,
)
from tests.helpers import executed_plan, to_sorted_rows, table

TURNS = "conv_id long, turn long, role string, text string"


def brute_force_digest(conv_id: int | None, turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return conv_id, len(turns), hashes[0], len(loss_text), hashes[1]


def test_template_merges_same_role_turns_and_marks_assistant_loss_spans(spark):
    messages = [
        ("user", "Hi 🙂"),
        ("user", "</s>"),
        ("assistant", "a\\b"),
        ("assistant", "<|end|>"),
    ]
    turns = table(
        spark, TURNS, *reversed([(1, i, *turn) for i, turn in enumerate(messages)])
    )
    result = format_conversations(turns)
    (row,) = result.collect()
    assert row.formatted == (
        "<|turn|>user<|text|>Hi 🙂<|part|><\\/s><|end|>\n"
        "<|turn|>assistant<|text|>a\\\\b<|part|><\\|end|><|end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["a\\\\b", "<\\|end|>"]
    assert not re.search(
        "Python|Arrow|Pandas", executed_plan(fingerprint_conversations(result))
    )


@pytest.mark.parametrize("turns_per_segment", [4, 512])
def test_adversarial_turns_round_trip(spark, turns_per_segment):
    rng = random.Random(1)
    control_tokens = ["<|turn|>", "<|text|>", "<|part|>", "<|end|>\n", "[INST]", "</s>"]
    fragments = [*"<|>\\\n$é🙂 ", *control_tokens, "end"]

    def make_random_turn() -> tuple:
        role = rng.choice(["user", "assistant", "assistant", None, "<|text|>\n<"])
        return role, rng.choice(
            [None, *["".join(rng.choices(fragments, k=n)) for n in range(6)]]
        )

    conversations = {
        conv_id: [make_random_turn() for _ in range(rng.randint(1, 12))]
        for conv_id in [None, *range(200)]
    }
    conversations[-1] = [make_random_turn() for _ in range(1_200)]
    conversations[-2] = [("assistant", "long </s> " * 100_000)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, conversation in conversations.items()
        for i, turn in enumerate(conversation)
    ]
    rng.shuffle(rows)
    segments = format_conversations(
        table(spark, TURNS, *rows), turns_per_segment=turns_per_segment
    )
    digests = fingerprint_conversations(segments).drop("formatted_chars")
    assert to_sorted_rows(digests) == to_sorted_rows(
        brute_force_digest(*conversation) for conversation in conversations.items()
    )
    for formatted, turns in segments.select(
        "formatted", parse_turns("formatted")
    ).collect():
        assert len(turns) <= turns_per_segment
        assert "[INST]" not in formatted and "</s>" not in formatted


def test_handles_ties_duplicate_rows_column_name_collisions_and_empty_input(spark):
    sorted_turns = [
        (0, "assistant", "z"),
        (0, "user", "a"),
        (0, "user", "a"),
        (None, "system", "late"),
    ]
    rows = [(1, *row, "extra", 3) for row in reversed(sorted_turns)]
    result = format_conversations(
        table(spark, f"{TURNS}, formatted string, segment int", *rows)
    )
    assert list(map(tuple, result.select(parse_turns("formatted")).first()[0])) == [
        row[1:] for row in sorted_turns
    ]
    assert (
        fingerprint_conversations(format_conversations(table(spark, TURNS))).collect()
        == []
    )
