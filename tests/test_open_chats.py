"""Open chats are answered turn after turn. The shop, its chats and the model are made up for the test."""

from __future__ import annotations

import json

import pytest

from retailyard.functions.text import strip_think_blocks, without_think_blocks
from retailyard.plans import assistant
from retailyard.schema import FEEDS
from retailyard.sources.tables import table_path
from tests.conftest import sf_dir
from tests.serial import table
from tests.shop import START, write_shop


def model():
    def call(messages: list[dict]) -> str:
        if messages[-1]["content"] == "fail":
            raise TimeoutError("no answer")
        assert messages[0]["role"] == "system" and messages[0]["content"]
        return "<think>hm</think> " + " / ".join(m["content"] for m in messages[1:])

    return call


def silent_model():
    def call(messages: list[dict]) -> str:
        raise AssertionError("asked again")

    return call


def _chat(request_id: int, channel: str, owner: int, conversation: int | None, message: str) -> tuple[str, dict]:
    return "chat", {"request_id": request_id, "channel": channel, "owner_id": owner, "conversation_id": conversation,
                    "message": message, "budget": None}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = write_shop(
        spark, str(tmp_path_factory.mktemp("shop")),
        [_chat(101, "staff", 1, 5, "c"), _chat(102, "shop", 7, None, "x")],
        assistant_messages=[
            (2, 5, "staff", 1, None, "assistant", "b", START), (1, 5, "staff", 1, None, "user", "a", START),
        ],
    )
    def line(text: str, done: bool) -> str:
        return json.dumps({"message": {"content": text}, "done": done})

    log = [(101, 0, START, line("<think>so</think>d", False)), (101, 1, START, line("", True)), (102, 0, START, line("lost", False))]
    spark.createDataFrame(log, FEEDS["reply_log"]).write.parquet(table_path(folder, "reply_log"))
    later = [
        (10, START, 110, "staff", 1, None, 5, None, "e"),
        (11, START, 111, "staff", 1, None, 5, None, "fail"),
        (12, START, 112, "staff", 1, None, 5, None, "g"),
        (13, START, 113, "staff", 2, None, 5, None, "not mine"),
        (14, START, 114, "shop", None, 7, None, 102, "y"),
        (15, START, 115, "shop", None, 8, None, 102, "not mine either"),
    ]
    spark.createDataFrame(later, FEEDS["chat_followups"]).write.parquet(table_path(folder, "chat_followups"))
    return folder


E1 = "a / b / c / d / e"
WANT = {
    2: ("broken", 0, "x"),
    10: ("none", 4, E1),
    11: ("none", 6, None),
    12: ("none", 7, f"{E1} / {E1} / fail / g"),
    13: ("none", 0, "not mine"),
    14: ("none", 2, "x / x / y"),
    15: ("none", 0, "not mine either"),
}


@pytest.mark.parametrize("at_once", [1, 50])
def test_each_answer_builds_on_those_before_it(spark, shop, tmp_path, at_once):
    saved = str(tmp_path / "answers")
    out = assistant.answer_open_chats(spark, shop, model, answers_dir=saved, at_once=at_once)
    assert {r.seq: (r.reason, r.turns_before, r.reply) for r in out.collect()} == WANT
    # Going on from the stored answers asks nothing again.
    again = assistant.answer_open_chats(spark, shop, silent_model, answers_dir=saved)
    assert {r.seq: (r.reason, r.turns_before, r.reply) for r in again.collect()} == WANT


def test_answers_join_their_stored_conversations(spark, shop, tmp_path, monkeypatch):
    monkeypatch.setattr("retailyard.plans.changes.new_output_dir", lambda spark, job: str(tmp_path / job))
    assistant.answer_open_chats(spark, shop, model)
    rows = spark.read.parquet(str(tmp_path / "answer_open_chats" / "new_turns")).orderBy("id").collect()
    assert len({r.id for r in rows}) == len(rows) and min(r.id for r in rows) > 2
    staff = [(r.role, r.content) for r in rows if r.conversation_id == 5]
    assert staff == [("user", "e"), ("assistant", E1), ("user", "fail"), ("user", "g"), ("assistant", WANT[12][2])]
    shopper = [(r.conversation_id > 5, r.customer_id, r.content) for r in rows if r.channel == "shop"]
    assert shopper == [(True, 7, c) for c in ("x", "x", "y", "x / x / y")]
    failed = spark.read.parquet(str(tmp_path / "answer_open_chats" / "failed_calls")).collect()
    assert [(r.seq, r.error) for r in failed] == [(11, "TimeoutError: no answer")]


def test_plain_strings_are_cleaned_like_columns(spark):
    texts = ["", " a ", "﻿ 　a ", "<THINK>\n</think>a<think>b</Think> c", "<think>a", "\x1ca\x1f",
             "<thinK>a</think>", "<think>a</think></think>", "\x0b\x85a"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_think_blocks("t").alias("c"))
    assert [(r.t, without_think_blocks(r.t)) for r in rows.collect()] == [(r.t, r.c) for r in rows.collect()]


def test_histories_hold_every_turn_in_order(spark):
    folder = sf_dir("0.01")
    want: dict[int, list] = {}
    for m in sorted(table(folder, "assistant_messages"), key=lambda m: (m["created_at"] is None, m["created_at"] or START, m["id"])):
        want.setdefault(m["conversation_id"], []).append((m["role"], m["content"]))
    rows = assistant.conversation_history(spark, folder).collect()
    assert {r.conversation_id: [(t.role, t.content) for t in r.turns] for r in rows} == want
    assert all(r.turn_count == len(r.turns) for r in rows)
