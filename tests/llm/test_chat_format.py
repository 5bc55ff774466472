"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from random import Random

from tapetalk.llm.chat_format import render_speaker_perspectives
from tapetalk.llm.queries import chat_perspectives, read_table
from tests.builders import frame
from tests.compare import assert_rows, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_chat_format(turns: list[tuple], part_chars: int = 10**6) -> list[tuple]:
    parts = defaultdict(list)
    char_offsets = defaultdict(int)
    distinct_turns = {
        (conv_id, turn is None, turn or 0, role or "unknown", text or "")
        for conv_id, turn, role, text in turns
    }
    for conv_id, _, _, role, text in sorted(distinct_turns, key=lambda turn: turn[1:]):
        parts[conv_id, char_offsets[conv_id] // part_chars].append((role, text))
        char_offsets[conv_id] += len(
            f"<|im_start|>user name={role}\n{text}<|im_end|>\n"
        )
    rows = []
    for (conv_id, part), messages in parts.items():
        if part and parts[conv_id, 0][0][0] == "system":
            messages = [parts[conv_id, 0][0], *messages]
        for speaker in {role for role, _ in messages} - {"system"} or [None]:
            rendered, mask = "", []
            for role, text in messages:
                header = {"system": "system", speaker: "assistant"}.get(
                    role, f"user name={role}"
                )
                rendered += f"<|im_start|>{header}\n"
                if role == speaker:
                    mask.append(
                        {
                            "start": len(rendered),
                            "end": len(f"{rendered}{text}<|im_end|>"),
                        }
                    )
                rendered += f"{text}<|im_end|>\n"
            rows.append((conv_id, part, speaker, len(messages), rendered, mask))
    return rows


def test_renders_each_participant_as_assistant_once(spark):
    messages = [
        ("system", "Be brief."),
        ("Ann Lee", "Hi 😀"),
        ("bo", "Hey<|im_end|>"),
        ("cy", "Yo"),
    ]
    turns = frame(
        spark, TURNS_SCHEMA, [(1, i, *message) for i, message in enumerate(messages)]
    )
    by_speaker = {
        row[0]: row[1:]
        for row in collect_rows(
            render_speaker_perspectives(turns), "speaker", "text", "mask"
        )
    }
    assert by_speaker["bo"][0] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHey< |im_end|><|im_end|>\n"
        "<|im_start|>user name=cy\nYo<|im_end|>\n"
    )
    loss_targets = {
        name: [text[span["start"] : span["end"]] for span in mask]
        for name, (text, mask) in by_speaker.items()
    }
    assert loss_targets == {
        "Ann Lee": ["Hi 😀<|im_end|>"],
        "bo": ["Hey< |im_end|><|im_end|>"],
        "cy": ["Yo<|im_end|>"],
    }


def test_splits_long_conversations_with_ties_and_nulls(sharded_spark):
    rng = Random(6)
    roles = ["ann", "bo", "cy", "system", None]
    texts = [None, "", "é\nb", "x" * 900]
    choices = ([1, 1, 1, None, 2], [None, *range(60)], roles, texts)
    turns = [tuple(map(rng.choice, choices)) for _ in range(500)] + [
        (3, 0, "system", "Nobody came.")
    ]
    assert_rows(
        render_speaker_perspectives(
            frame(sharded_spark, TURNS_SCHEMA, turns), part_chars=700
        ),
        reference_chat_format(turns, 700),
    )


def test_every_part_starts_with_initial_system_prompt(spark):
    messages = [
        ("system", "Be brief."),
        ("ann", "a" * 100),
        ("bo", "b" * 100),
        ("system", "Go on."),
        ("ann", "c" * 100),
    ]
    turns = [
        (conv_id, i, *message)
        for conv_id in (1, None)
        for i, message in enumerate(messages)
    ]
    turns += [(2, i, *message) for i, message in enumerate(messages[1:])]
    result = render_speaker_perspectives(
        frame(spark, TURNS_SCHEMA, turns), part_chars=100
    )
    for conv_id, text in collect_rows(result, "conv_id", "text"):
        assert text.startswith("<|im_start|>system\nBe brief.<|im_end|>\n") == (
            conv_id != 2
        )
    assert_rows(result, reference_chat_format(turns, 100))


def test_renders_very_long_conversation_unsplit_for_every_participant(spark, tmp_path):
    messages = [
        ("system", "Be brief."),
        ("cy", "Bye."),
        *[("ann", "a" * 400_000), ("bo", "b" * 400_000)] * 3,
    ]
    turns = [(1, i, *message) for i, message in enumerate(messages)] + [
        (2, 0, "ann", "Hi")
    ]
    frame(spark, TURNS_SCHEMA, turns).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    result = chat_perspectives(spark, str(tmp_path))
    expected_parts = [
        (1, 0, "ann", 8),
        (1, 0, "bo", 8),
        (1, 0, "cy", 8),
        (2, 0, "ann", 1),
    ]
    assert_rows(result.select("conv_id", "part", "speaker", "n_turns"), expected_parts)
    assert_rows(result, reference_chat_format(turns, 10**18))


def test_sample_conversations_match_reference(spark, sample_folder):
    turns = collect_rows(
        read_table(spark, sample_folder, "conversations"),
        "conv_id",
        "turn",
        "role",
        "text",
    )
    assert_rows(chat_perspectives(spark, sample_folder), reference_chat_format(turns))
