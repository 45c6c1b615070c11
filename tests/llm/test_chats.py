"""Tests for chat deduplication and formatting. All chat turns are synthetic."""

import random
import re

import pytest

from footfall.llm import chats
from footfall.runtime import settings
from tests.builders import frame
from tests.compare import assert_rows_equal, records
from tests.llm.corpus import add_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("turns_per_part", [4_096, 3])
def test_prefix_deduplication_matches_brute_force(spark, monkeypatch, turns_per_part):
    monkeypatch.setattr(chats, "TURNS_PER_PART", turns_per_part)
    rng = random.Random(0)
    messages = [("user", "a"), ("assistant", "a"), ("usera", "")]
    logs = [
        tuple(rng.choices(messages, [6, 3, 1], k=rng.randint(1, 7))) for _ in range(300)
    ]
    turns = [
        (conv_id, turn_number, *turn)
        for conv_id, log in enumerate(logs)
        for turn_number, turn in zip(
            sorted(rng.sample(range(-5, 15), len(log))), log, strict=True
        )
    ]
    rng.shuffle(turns)
    prefixes = {log[:length] for log in logs for length in range(len(log))}
    assert_rows_equal(
        chats.deduplicate_conversations(frame(spark, turns, TURN_SCHEMA)),
        [(logs.index(log), logs.count(log)) for log in set(logs) - prefixes],
    )


def test_renders_latest_snapshot_with_assistant_spans(spark):
    log = [
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "x" * 500_000),
        ("assistant", "Bye"),
    ]
    turns = [(length, n, *log[n]) for length in (1, 2, 4) for n in range(length)]
    [chat] = records(chats.format_chats(frame(spark, turns, TURN_SCHEMA)))
    assert (chat["conv_id"], chat["n_turns"]) == (4, 4)
    assert chat["text"] == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in log
    )
    responses = [chat["text"][span["start"] : span["end"]] for span in chat["spans"]]
    assert responses == ["Hello<|im_end|>", "Bye<|im_end|>"]


def test_handles_nulls_duplicates_ties_and_long_conversations(spark):
    turns = [
        *[(1, 0, "user", "twice")] * 2,
        (1, 1, "b", "tied"),
        (1, 1, "a", "tied"),
        (1, None, None, None),
        (1, 5_000, "user", "much later"),
        (None, 0, "user", "no id"),
    ]
    turns_df = add_conflicting_columns(
        frame(spark, turns, TURN_SCHEMA), "place", "chat", "digest", "part"
    )
    result_df = chats.format_chats(turns_df, chats.ChatTemplate("[", ":", "]", ""))
    assert_rows_equal(
        result_df.select("conv_id", "part", "text"),
        [
            (1, 0, "[unknown:][user:twice][a:tied][b:tied]"),
            (1, 1, "[user:much later]"),
            (None, 0, "[user:no id]"),
        ],
    )


def test_text_is_shuffled_once(spark, capsys):
    turns_df = frame(
        spark, [(n, 0, "user", f"hello {n}") for n in range(9)], TURN_SCHEMA
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        chats.format_chats(turns_df).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum(bool(re.search(r"\b(buf|turns|text)#", exchange)) for exchange in exchanges)
        == 1
    )


def test_empty_input(spark):
    assert chats.format_chats(frame(spark, [], TURN_SCHEMA)).isEmpty()
