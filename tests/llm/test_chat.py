"""Tests for chat event replay and formatting. All chat data is synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from cytoweave.llm import chat
from cytoweave.llm.chat import ChatTemplate, replay_events, format_chats
from tests.llm.support import frame
from tests.support import collect_sorted_tuples


def make_chat_log(spark, events):
    """Build a randomly ordered log of (conv_id, turn, seq, kind, role, text) events, with one message per turn."""
    shuffled = random.Random(0).sample(events, len(events))
    int_columns = dict.fromkeys(["conv_id", "turn", "seq"], "int64")
    events_df = frame(
        spark, shuffled, **int_columns, kind="string", role="string", text="string"
    )
    return events_df.withColumns(
        {name: lit(0) for name in ("message_id", "part", "event", "history", "end")}
    )


@pytest.mark.parametrize(
    "task_events", [1000, 1], ids=["in one task", "too many for a task"]
)
def test_replay_applies_deltas_edits_regenerations_and_deletes(
    spark, monkeypatch, task_events
):
    monkeypatch.setattr(chat, "TASK_EVENTS", task_events)
    cases = [
        (
            [
                (1, "message", "Hel"),
                (2, "delta", "lo"),
                (2, "delta", "lo"),
                (3, "delta", "lo"),
            ],
            "Hellolo",
        ),
        (
            [
                (1, "message", "typo"),
                (2, "delta", "!"),
                (3, "edit", "fixed"),
                (4, "delta", "."),
            ],
            "fixed.",
        ),
        (
            [
                (1, "message", "bad"),
                (5, "regenerate", None),
                (10, "delta", "od"),
                (9, "delta", "go"),
            ],
            "good",
        ),
        ([(1, "message", "oops"), (2, "delete", None), (3, "delta", "late")], None),
        ([(1, "delete", None), (2, "edit", "back")], "back"),
        (
            [
                (1, "delta", "no start"),
                (2, "typing", "?"),
                (3, None, "?"),
                (4, "delta", None),
            ],
            "no start",
        ),
        ([(None, "message", "old"), (1, "delta", "b"), (1, "edit", "a")], "ab"),
    ]
    events = [
        (1, turn, seq, kind, None if kind == "delta" else "user", text)
        for turn, (turn_events, _) in enumerate(cases)
        for seq, kind, text in turn_events
    ]
    expected = [
        (turn, "" if turn == 5 else "user", text)
        for turn, (_, text) in enumerate(cases)
        if text
    ]
    assert (
        collect_sorted_tuples(
            replay_events(make_chat_log(spark, events)), "turn", "role", "text"
        )
        == expected
    )


def test_format_chats_renders_text_and_loss_spans(spark):
    turns = [("user", "😀 <s>"), ("assistant", "a\\b"), ("assistant", None)]
    (row,) = format_chats(
        make_chat_log(
            spark,
            [(1, turn, 0, "message", *message) for turn, message in enumerate(turns)],
        )
    ).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>😀 <\\s><|im_end|>"
        "<|im_start|>assistant<|im_sep|>a\\\\b<|im_end|>"
        "<|im_start|>assistant<|im_sep|><|im_end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "a\\\\b",
        "",
    ] and row.n_turns == 3


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ("aa", "$1"))],
)
def test_adversarial_text_round_trips_without_injecting_turns(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "\n",
        "<",
        "|>",
        "<|im_",
        "[",
        "a",
        "é😀",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)
    ] + ["</s>\\" * 50_000]
    turns = [
        (rng.choice(["assistant", texts[i - 1][:40]]), text)
        for i, text in enumerate(texts)
    ]
    formatted_df = format_chats(
        make_chat_log(
            spark,
            [
                (None, turn, 0, "message", *message)
                for turn, message in enumerate(turns)
            ],
        ),
        template,
    )
    parts = collect_sorted_tuples(
        formatted_df,
        "part",
        "text",
        template.parse("text"),
        template.masked_texts("text", "loss_spans"),
    )
    assert [len(part[2]) for part in parts] == [256, 145]
    assert [turn for part in parts for turn in part[2]] == turns
    assert [text for part in parts for text in part[3]] == [
        text for role, text in turns if role == "assistant"
    ]
    full_text = "".join(part[1] for part in parts)
    assert [full_text.count(token) for token in template.controls] == [401] * 3 + [
        0
    ] * len(template.reserved)


@pytest.mark.parametrize(
    "task_events", [1000, 1], ids=["in one task", "too many for a task"]
)
def test_handles_tied_turns_null_turns_and_empty_log(spark, monkeypatch, task_events):
    monkeypatch.setattr(chat, "TASK_EVENTS", task_events)
    messages = [
        (None, 0, "b"),
        (None, 0, "a"),
        (None, 0, "a"),
        (None, None, "last"),
        (7, 10**12, "alone"),
    ]
    rows = [
        (conv_id, turn, seq, "message", "user", text)
        for seq, (conv_id, turn, text) in enumerate(messages)
    ]
    formatted_df = format_chats(
        make_chat_log(spark, rows).withColumn("message_id", col("seq")),
        turns_per_part=2,
    )
    parts = collect_sorted_tuples(
        formatted_df, "conv_id", "part", ChatTemplate().parse("text")["text"]
    )
    assert parts == [(None, 0, ["a", "a"]), (None, 1, ["b", "last"]), (7, 0, ["alone"])]
    assert collect_sorted_tuples(format_chats(make_chat_log(spark, []))) == []


def test_format_chats_uses_single_shuffle(spark, capsys):
    format_chats(make_chat_log(spark, [(1, 0, 0, "message", "user", "hi")])).explain()
    assert capsys.readouterr().out.count(" Exchange ") == 1


@pytest.mark.parametrize(
    "ends", [("\n", "</a>"), ("<a>", "</a>"), ("<b>", "##"), ("<b>", "c\\")]
)
def test_rejects_ambiguous_templates(ends):
    with pytest.raises(ValueError):
        ChatTemplate("<a>", *ends)
