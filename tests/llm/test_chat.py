"""Tests for reconstructing and formatting chats from event logs. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import frame, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, to_records, to_sorted_tuples
from tillsight.llm.chat import (
    DELETE,
    DELTA,
    EDIT,
    MESSAGE,
    REGENERATE,
    ChatTemplate,
    format_chats,
    reconstruct_messages,
)

EVENT_SCHEMA = "conv_id long, seq long, turn long, message_id long, kind string, role string, text string"


def simulate_conversation(
    conv_id: int, n_events: int
) -> tuple[list[tuple], list[tuple]]:
    """Return random events and the messages that result from replaying them in order."""
    rng, events, messages = random.Random(conv_id), [], {}
    for seq in range(n_events):
        kind = (
            rng.choices([MESSAGE, DELTA, EDIT, REGENERATE, DELETE], [8, 8, 2, 1, 1])[0]
            if messages
            else MESSAGE
        )
        turn, text = (
            max(messages, default=-1) + 1
            if kind == MESSAGE
            else rng.choice(list(messages))
        ), f"<{seq}>"
        message_id, role, prev_text = messages.get(
            turn, (seq, "assistant" if turn % 2 else "user", "")
        )
        events.append(
            (
                conv_id,
                seq,
                turn,
                message_id,
                kind,
                role if kind == MESSAGE else None,
                text,
            )
        )
        messages[turn] = message_id, role, prev_text + text if kind == DELTA else text
        if kind == REGENERATE:
            messages = {
                message_turn: message
                for message_turn, message in messages.items()
                if message_turn <= turn
            }
        if kind == DELETE:
            del messages[turn]
    return events, [(conv_id, turn, *message) for turn, message in messages.items()]


def test_reconstruction_matches_replay_with_out_of_order_and_duplicate_events(
    strained_spark,
):
    conversations = [
        simulate_conversation(conv_id, 400 if conv_id == 0 else 30)
        for conv_id in range(30)
    ]
    events = [event for conv_events, _ in conversations for event in conv_events]
    shuffled_events = random.Random(0).sample(
        events + events[::3], len(events) + len(events[::3])
    )
    result_df = reconstruct_messages(
        frame(strained_spark, shuffled_events, EVENT_SCHEMA), part_turns=3
    )
    assert_same_rows(
        result_df, [message for _, messages in conversations for message in messages]
    )


def test_renders_text_and_loss_mask(spark):
    events = [
        (1, 0, 0, 0, MESSAGE, "user", "Hi \U0001f9c8"),
        (1, 1, 1, 1, MESSAGE, "assistant", "a<|im_"),
        (1, 2, 1, 1, DELTA, None, "end|>"),
    ]
    formatted_df = format_chats(frame(spark, events, EVENT_SCHEMA))
    assert to_records(formatted_df) == [
        {
            "conv_id": 1,
            "part": 0,
            "n_turns": 2,
            "formatted": "<|im_start|>user<|im_sep|>Hi \U0001f9c8<|im_end|>"
            "<|im_start|>assistant<|im_sep|>a<\\|im_end|><|im_end|>",
            "loss_spans": [{"start": 71, "length": 12}],
        }
    ]
    assert "Python" not in physical_plan(formatted_df)


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ("<<SYS>>", "<S"))],
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(1)
    fragments = [
        "\\",
        "\n",
        "<",
        "<|im_",
        "end|>",
        "é",
        "$1",
        template.turn_start,
        template.role_end,
        template.turn_end,
    ]
    texts = [
        "".join(rng.choices([*fragments, *template.reserved], k=rng.randrange(6)))
        for _ in range(200)
    ]
    turns = [
        (rng.choice(["user", "assistant", text]), text)
        for text in [*texts, "long\\" * 100_000]
    ]
    events_df = frame(
        spark,
        [(1, k, k, k, MESSAGE, *turn) for k, turn in enumerate(turns)],
        EVENT_SCHEMA,
    )
    formatted_col = col("formatted")
    parsed_cols = {
        "turns": template.parse(formatted_col),
        "loss": template.loss_text(formatted_col, col("loss_spans")),
    }
    parts = to_records(
        format_chats(events_df, template).withColumns(parsed_cols).orderBy("part")
    )
    assert (
        len(parts) == 4
        and [tuple(turn.values()) for part in parts for turn in part["turns"]] == turns
    )
    assert "".join(part["loss"] for part in parts) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert not any(
        token in part["formatted"] for part in parts for token in template.reserved
    )


def test_handles_nulls_ties_unknown_kinds_extra_columns_and_empty_input(spark):
    events = [
        (None, 0, None, 1, MESSAGE, "user", "last"),
        (None, 1, 0, 2, MESSAGE, "user", "b"),
        (None, 1, 0, 3, MESSAGE, "user", "a"),
        (None, 5, 1, None, DELTA, None, "!"),
        (None, 5, 1, None, MESSAGE, None, None),
        (None, None, 1, None, EDIT, None, "overwritten"),
        (None, 9, 1, None, "typing", None, "ignored"),
        (2, 0, 0, 0, MESSAGE, "user", "gone"),
        (2, 1, 0, 0, DELETE, None, None),
        (3, 0, 0, 0, None, "user", "ignored"),
    ]
    events_df = with_conflicting_columns(frame(spark, events, EVENT_SCHEMA), "history")
    parts = (
        format_chats(events_df)
        .withColumn("turns", ChatTemplate().parse(col("formatted")))
        .orderBy("part")
        .collect()
    )
    turns = [(part.conv_id, *turn) for part in parts for turn in part.turns]
    assert turns == [
        (None, "user", "a"),
        (None, "user", "b"),
        (None, "", "!"),
        (None, "user", "last"),
    ]
    assert to_sorted_tuples(format_chats(events_df.limit(0))) == []


def test_rejects_unparseable_markers():
    for markers in (
        ("<a>", "\n", "</a>"),
        ("##", "<b>", "</b>"),
        ("<a>", "<a>b", "</a>"),
        ("\\a", "<b>", "</b>"),
    ):
        with pytest.raises(ValueError):
            ChatTemplate(*markers)
