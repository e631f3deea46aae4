"""Tests for chat reconstruction and formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    reconstruct_messages,
    format_chats,
    format_turns,
)
from tallyhouse.operators.hot_keys import HOT_KEY_SETTING
from tests.llm.support import assert_no_python_udf_or_cartesian, with_clashing_columns
from tests.support import assert_same_rows, final_plan, make_dataframe, collect_rows

EVENTS_SCHEMA = "conv_id bigint, seq bigint, message_id bigint, kind string, role string, text string"


def replay_events(events: list[tuple]) -> list[tuple]:
    """Reconstruct one conversation's messages by applying its events sequentially."""
    messages, deleted_ids, discarded_ids = {}, set(), set()
    for _, _, message_id, kind, role, text in events:
        first_role, current_text = messages.get(message_id, (role, ""))
        messages[message_id] = first_role, (
            current_text + text if kind == "delta" else text
        )
        if kind == "regenerate":
            discarded_ids.update(list(messages)[list(messages).index(message_id) + 1 :])
        if kind != "delta":
            deleted_ids = (
                deleted_ids | {message_id}
                if kind == "delete"
                else deleted_ids - {message_id}
            )
    return [
        turn
        for message_id, turn in messages.items()
        if message_id not in deleted_ids | discarded_ids
    ]


def round_trip_chats(chats, template: ChatTemplate = ChatTemplate()) -> dict:
    formatted = F.col("formatted")
    loss_text = template.masked_text(formatted, F.col("loss_spans"))
    rows = collect_rows(chats.select("conv_id", template.parse(formatted), loss_text))
    return {
        conv_id: ([(turn["role"], turn["text"]) for turn in turns], text)
        for conv_id, turns, text in rows
    }


def with_loss_text(turns: list[tuple]) -> tuple:
    return turns, "".join(text for role, text in turns if role == "assistant")


def test_format_chats_handles_all_event_kinds(spark):
    events = [
        (1, 1, 10, "message", "user", "Helo"),
        (1, 2, 10, "edit", None, "Hi </s>"),
        (1, 3, 11, "message", "assistant", "Go"),
        (1, 4, 11, "delta", None, " away"),
        (1, 5, 12, "message", "user", "Rude!"),
        (1, 6, 11, "regenerate", None, None),
        (1, 7, 11, "delta", None, "Hé"),
        (1, 8, 11, "delta", None, "llo"),
        (1, 9, 13, "message", "user", "Oops"),
        (1, 10, 13, "delete", None, None),
    ]
    chats = format_chats(make_dataframe(spark, reversed(events), EVENTS_SCHEMA))
    prefix = (
        "<|im_start|>user<|im_sep|>Hi &#60;/s><|im_end|><|im_start|>assistant<|im_sep|>"
    )
    assert collect_rows(chats) == [
        (1, 2, f"{prefix}Héllo<|im_end|>", [{"start": len(prefix), "length": 5}])
    ]
    assert_no_python_udf_or_cartesian(chats)
    assert final_plan(chats).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("stretch_length", [1, 7, 4096])
def test_chunked_reconstruction_matches_sequential_replay(spark, stretch_length):
    rng, events, expected = random.Random(6), [], []
    for conv_id in range(60):
        kinds = rng.choices(EVENT_KINDS, [3, 12, 2, 1, 1], k=rng.randint(1, 60))
        log = [
            (
                conv_id,
                seq,
                seq // 6 - rng.randint(0, 2),
                kind,
                rng.choice("uas"),
                f"{seq},",
            )
            for seq, kind in enumerate(kinds)
        ]
        events += log + rng.sample(log, len(log) // 4)
        expected += [(conv_id, *turn) for turn in replay_events(log)]
    rng.shuffle(events)
    messages = reconstruct_messages(
        make_dataframe(spark, events, EVENTS_SCHEMA), stretch_length
    )
    assert (
        collect_rows(
            messages.sort("conv_id", "opened").select("conv_id", "role", "text")
        )
        == expected
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>")]
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(7)
    fragments = "<|im_start|> <|im_sep|> <|im_end|> </s> [INST] [/INST] &#60; &#38;"
    fragments += " &# & # < [ |im_end|> 🙂"
    random_texts = (
        "".join(rng.choices([*fragments.split(), "\n"], k=rng.randint(0, 6)))
        for _ in range(3000)
    )
    turns = [(rng.choice(["assistant", "user", text]), text) for text in random_texts]
    turns.append(("assistant", "long " * 200_000))
    events = [(1, i, i, "message", *turn) for i, turn in enumerate(turns)]
    chats = format_chats(make_dataframe(spark, events, EVENTS_SCHEMA), template)
    assert round_trip_chats(chats, template) == {1: with_loss_text(turns)}
    formatted = chats.first().formatted
    markers = template.turn_start, template.role_end, template.turn_end
    for control_token in (*markers, *template.reserved):
        assert formatted.count(control_token) == (
            len(turns) if control_token in markers else 0
        )


def test_chunked_formatting_matches_unchunked_for_long_conversation(spark, configure):
    roles = ["user", "assistant"]
    log = [
        (None, seq, seq // 2, "delta", roles[seq // 2 % 2], "é<s>")
        for seq in range(999)
    ]
    events = make_dataframe(spark, log, EVENTS_SCHEMA)
    _, _, texts, spans = zip(
        *collect_rows(format_turns(events, stretch_length=25).sort("start"))
    )
    expected = [(None, 500, "".join(texts), [*filter(None, spans)])]
    assert collect_rows(format_chats(events)) == expected
    configure({HOT_KEY_SETTING: 100})
    assert (
        collect_rows(format_chats(events.withColumn("seq", 999 * events.seq)))
        == expected
    )


def test_format_chats_handles_edge_cases(spark):
    events = [
        (None, 1, None, "message", None, None),
        (2, None, 1, "delta", "assistant", "!"),
        (2, 5, 1, "delta", None, "c"),
        (2, 5, 1, "delta", None, "b"),
        (2, 5, 1, "delta", None, "b"),
        (2, 5, 1, "message", None, "z"),
        (2, 5, 0, "message", "user", ""),
        (2, 6, 1, None, None, "ignored"),
        (2, 7, 1, "typing", None, "ignored"),
        (3, 1, 1, "delete", "user", "gone"),
    ]
    chats = format_chats(
        with_clashing_columns(make_dataframe(spark, events, EVENTS_SCHEMA))
    )
    expected_turns = {None: [("", "")], 2: [("user", ""), ("assistant", "zbc!")]}
    assert round_trip_chats(chats) == {
        conv_id: with_loss_text(turns) for conv_id, turns in expected_turns.items()
    }
    assert_same_rows(format_chats(make_dataframe(spark, [], EVENTS_SCHEMA)), [])


def test_template_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_start="$$$")
