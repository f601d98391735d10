"""Conversation repair on made-up chat turns, against a search that keeps every best edit as text."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from retailyard.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, position int, fault string, edits string"
BLANKS = " \t\n\x0b\x0c\r"


def _plain(turns):
    """Report of one conversation (turn, role, text), by trying all edits from the back."""
    seen, kinds = set(), []
    for _, role, text in turns:
        end = text.rstrip(BLANKS)[-1:]
        kinds.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    legal = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    best = {state: (0 if state in ("", "a") else 10**6, "", ()) for state in ("", "s", "u", "a")}
    for at in range(len(turns), -1, -1):
        if at < len(turns):
            _, role, text = turns[at]
            extra = 5 if kinds[at] == "truncated" else 0
            now = {}
            for state in best:
                options = [(2, "D", None, state)]
                if kinds[at] in ("", "truncated"):
                    options += [(extra, "K", f"{role}:{text}", role[:1])] if (state, role[:1]) in legal else []
                    options += [(1 + extra, "R", f"{r}:{text}", r[0]) for r in ("user", "assistant") if (state, r[0]) in legal]
                now[state] = min(
                    (cost + best[to][0], edit + best[to][1], ((line,) if line is not None else ()) + best[to][2])
                    for cost, edit, line, to in options
                )
            best = now
        for _ in range(3):
            for state in best:
                role = "assistant" if state == "u" else "user"
                cost, edits, lines = best[role[0]]
                best[state] = min(best[state], (cost + 5, "I" + edits, (f"{role}:", *lines)))
    cost, audit, lines = best[""]
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, kinds.count("blank"), kinds.count("duplicate"),
        kinds.count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("block", [2, 4_096])
def test_equals_the_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block)
    rng = random.Random(11)
    roles, texts = ["user", "assistant", "system", "tool", " ", ""], ["Yes.", "No!", "cut", "", " \n", "é?", "ü"]
    chats = {
        c: [(t if rng.random() < 0.9 else None, rng.choices(roles, [9, 9, 3, 1, 1, 1])[0], rng.choice(texts) + rng.choice(["", f"{t}."]))
            for t in sorted(rng.sample(range(30), rng.randint(1, 12)))]
        for c in range(250)
    }
    table = spark.createDataFrame([(c, *turn, 1, "x", "y") for c, chat in chats.items() for turn in chat], SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in repair.conversation_reports(table, table).collect()}
    order = lambda t: (t[0] is not None, t[0] or 0)
    unclear = {c for c, chat in chats.items() if len({t for t, _, _ in chat}) < len(chat)}
    assert len(unclear) < 200
    for c, chat in chats.items():
        if c not in unclear:
            assert got[c] == _plain(sorted(chat, key=order)), chat


def test_odd_rows(spark):
    long = "word " * 100_000 + "."
    rows = [
        (1, None, None, None), (2, 0, "user", long), (2, 1, "assistant", long), (2, 1, "assistant", long),
        (None, 0, "user", "Hm."), (3, 5, "user", "Only a question?"),
    ]
    table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)
    none_left = table.where("conv_id = 3 and turn < 0")
    reports = {r.conv_id: r for r in repair.conversation_reports(table.where("conv_id is not null"), table).collect()}
    assert {c: r.audit for c, r in reports.items()} == {1: "D", 2: "KKD", 3: "D"}
    assert reports[2].duplicate == 1 and reports[1].blank == 1
    whole = repair.repaired_turns(table).where("edit != 'D' and conv_id = 2").orderBy("position").collect()
    assert [(r.role, r.text) for r in whole] == [("user", long), ("assistant", long)]
    empty = repair.conversation_reports(table.where("conv_id = 3"), none_left).collect()
    assert [tuple(r) for r in empty] == [(3, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
