"""Tests for resolving and formatting chat event logs. All chat turns are synthetic."""

import hashlib
import random
import re

import pytest

from stopwise.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    resolve_final_messages,
    format_conversations,
    format_conversation_parts,
)
from stopwise.llm.chat_audit import compute_event_log_digests, summarize_formatted
from stopwise.sources.literal import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    largest_task_share,
    get_physical_plan,
    collect_rows,
)

SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def create_chat_log(spark, events):
    return with_conflicting_columns(create_literal_df(spark, events, SCHEMA))


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    cases = [
        (
            "Hello!",
            [
                (0, "message", None),
                (1, "delta", "Hel"),
                (1, "delta", "Hel"),
                (2, "delta", "lo!"),
            ],
        ),
        ("haha", [(0, "message", ""), (1, "delta", "ha"), (10, "delta", "ha")]),
        (
            "fixed",
            [
                (0, "message", "tpyo"),
                (1, "edit", "fix"),
                (2, "delta", "ed"),
                (3, "rate", "5 stars"),
            ],
        ),
        (
            "new",
            [
                (0, "message", "o"),
                (1, "delta", "ld"),
                (2, "regenerate", None),
                (3, "delta", "new"),
            ],
        ),
        (None, [(0, "message", "oops"), (1, "delete", None), (2, "delta", "late")]),
        ("back", [(0, "message", "oops"), (1, "delete", None), (2, "edit", "back")]),
        ("no start", [(5, "delta", "no"), (6, "delta", " start"), (7, None, "?")]),
        (
            "zab",
            [
                (1, "delta", "b"),
                (1, "delta", "a"),
                (1, "message", "z"),
                (None, "edit", "first"),
            ],
        ),
    ]
    events = [
        (1, turn, None, seq, kind, "user" if index == 0 else None, text)
        for turn, (_, history) in enumerate(cases)
        for index, (seq, kind, text) in enumerate(history)
    ]
    random.Random(1).shuffle(events)
    assert {
        row["turn"]: (row["role"], row["text"])
        for row in collect_rows(resolve_final_messages(create_chat_log(spark, events)))
    } == {turn: ("user", text) for turn, (text, _) in enumerate(cases) if text}


def test_digests_match_sequential_replay_of_random_logs(spark):
    rng = random.Random(4)
    events = [
        (rng.randrange(30), rng.randrange(5), 0, rng.choice([None, *range(8)]))
        + (
            rng.choice([*EVENT_KINDS, "delta", "delta"]),
            rng.choice(["user", "assistant", None]),
        )
        + (rng.choice([None, "", "a", "b", "é</s>"]),)
        for _ in range(1200)
    ]

    def sort_key(event: tuple) -> list:
        *_, seq, kind, role, text = event
        return [
            (value is not None, value)
            for value in (seq, EVENT_KINDS.index(kind), text, role)
        ]

    texts, roles = {}, {}
    for conv_id, turn, _, _, kind, role, text in sorted(set(events), key=sort_key):
        roles[conv_id, turn] = role or roles.get((conv_id, turn), "")
        prefix = texts.get((conv_id, turn), "") if kind == "delta" else ""
        texts[conv_id, turn] = (
            None if kind == "delete" or prefix is None else prefix + (text or "")
        )
    rows = collect_rows(
        compute_event_log_digests(create_chat_log(spark, events + events[:200]))
    )
    assert {row["conv_id"] for row in rows} == {
        key[0] for key, text in texts.items() if text is not None
    }
    for row in rows:
        turn_keys = [
            key
            for key in sorted(texts)
            if key[0] == row["conv_id"] and texts[key] is not None
        ]
        assert row["turns_sha256"] == sha256(
            "".join(f"{roles[key]}\n{texts[key]}\n" for key in turn_keys)
        )
        assert row["loss_sha256"] == sha256(
            "".join(texts[key] for key in turn_keys if roles[key] == "assistant")
        )


def test_returns_one_row_per_conversation_regardless_of_turn_numbering(spark):
    numberings = [[255, 256], [-5, 1000, 2000, 3000, 4000, None], list(range(1000))]
    events = [
        (conv_id, turn, 0, 0, "message", ("user", "assistant")[index % 2], f"é{index}")
        for conv_id, turns in enumerate(numberings)
        for index, turn in enumerate(turns)
    ]
    rows = (
        format_conversations(create_chat_log(spark, events))
        .orderBy("conv_id")
        .collect()
    )
    for row, turns in zip(rows, numberings, strict=True):
        expected_texts = [f"é{index}" for index in range(len(turns))]
        assert (row.n_turns, re.findall(r"é\d+", row.formatted)) == (
            len(turns),
            expected_texts,
        )
        assert [
            row.formatted[start:end] for start, end in row.loss_spans
        ] == expected_texts[1::2]


def test_formatted_text_and_loss_spans(spark):
    events = [
        (1, 1, 1, 0, "message", "assistant", "😀</s>"),
        (1, 0, 0, 0, "message", "user", "Hi"),
    ]
    formatted = format_conversations(create_chat_log(spark, events))
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange",
                get_physical_plan(
                    format_conversation_parts(create_chat_log(spark, events))
                ),
            )
        )
        == 1
    )
    assert "Python" not in get_physical_plan(formatted)
    row = formatted.first()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>Hi<|im_end|><|im_start|>assistant<|im_sep|>😀<␛/s><|im_end|>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["😀<␛/s>"]


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    template, rng = ChatTemplate(), random.Random(2)
    fragments = [
        *template.controls,
        template.escape,
        "<",
        "<|im_",
        "end|>",
        "\n",
        "\\",
        "$1",
        "é😀",
        "ok",
    ]
    conversations = {
        conv_id: [
            (
                rng.choice([turn, turn, turn - 1, None]),
                rng.choice(
                    ["user", "assistant", "assistant", None, template.separator]
                ),
                rng.choice(
                    [None, *("".join(rng.choices(fragments, k=k)) for k in range(6))]
                ),
            )
            for turn in range(rng.randint(1, 14))
        ]
        for conv_id in [None, *range(60)]
    }
    conversations[99] = [(0, "assistant", "long </s>" * 200_000)] * 2
    events = [
        (conv_id, turn, message_id, 0, "message", role, text)
        for conv_id, turns in conversations.items()
        for message_id, (turn, role, text) in enumerate(turns)
    ]
    formatted = format_conversation_parts(
        create_chat_log(spark, events), turns_per_part=4
    )
    for row in collect_rows(formatted):
        control_counts = [
            row["formatted"].count(control) for control in template.controls
        ]
        assert control_counts == [row["n_turns"]] * 3 + [0] * 5

    rows = collect_rows(summarize_formatted(formatted))
    assert len(rows) == len(conversations)
    assert_same_rows(
        summarize_formatted(format_conversations(create_chat_log(spark, events))), rows
    )
    for row in rows:
        input_turns = conversations[row["conv_id"]]
        turns = sorted(
            (n is None, n or 0, role or "", text or "") for n, role, text in input_turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), sha256(transcript))
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text),
        )


def test_large_conversation_does_not_cause_task_skew(spark):
    events = spark.range(30_000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "id AS message_id",
        "0 AS seq",
        "'message' AS kind",
        "'user' AS role",
        "'a' AS text",
    )
    assert largest_task_share(format_conversation_parts(events)) < 0.25


def test_empty_log_returns_no_rows(spark):
    assert (
        summarize_formatted(format_conversations(create_chat_log(spark, []))).count()
        == 0
    )


def test_rejects_template_with_overlapping_control_tokens():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(opening="##")
