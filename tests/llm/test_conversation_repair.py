"""Repaired conversations against a search that compares whole audits."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from logscope.llm import conversation_repair as C

SCHEMA = "conv_id long, turn long, role string, text string, position long, chunk string, row string"


def fault_of(role: str, text: str, before: set) -> str | None:
    shown = re.sub(r"[ \t-\r]+$", "", text)
    if not shown:
        return "blank"
    if (role, text) in before:
        return "duplicate"
    return None if shown[-1] in ".!?" else "truncated"


def expected(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """The cheapest and then first audit, and what it leaves, by comparing all suffixes."""
    before: set = set()
    faults = []
    for role, text in turns:
        faults.append(fault_of(role, text, before))
        before.add((role, text))
    leads = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
    states = ["", "s", "u", "a"]
    best = {state: (0, "", []) for state in ("", "a")}

    def with_inserted(best: dict) -> dict:
        for _ in range(4):
            for state in states:
                for role in ("user", "assistant"):
                    after = best.get(leads.get((state, role[0])))
                    if after:
                        option = (after[0] + 5, "I" + after[1], [role + ":", *after[2]])
                        best[state] = min(best.get(state, option), option)
        return best

    best = with_inserted(best)
    for (role, text), fault in list(zip(turns, faults, strict=True))[::-1]:
        options = defaultdict(list)
        for state in states:
            if state in best:
                cost, audit, left = best[state]
                options[state].append((cost + 2, "D" + audit, left))
            if fault in ("blank", "duplicate"):
                continue
            for letter, price, given in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                after = best.get(leads.get((state, given[:1])))
                if after:
                    options[state].append((after[0] + price + 5 * (fault == "truncated"), letter + after[1], [f"{given}:{text}", *after[2]]))
        best = with_inserted({state: min(some) for state, some in options.items()})
    return best[""]


def made_up(rng: random.Random, length: int) -> list[tuple[str, str]]:
    roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", "tool", "user", ""], ["assistant"], ["user"]])
    texts = rng.choice([["Yes.", "No!", "Why?\n", "x", " "], [f"Text {k}." for k in range(500)], [f"没有 {k}" for k in range(500)] + ["Sure."]])
    steady = rng.random() < 0.5
    return [(roles[k % len(roles)] if steady and rng.random() < 0.9 else rng.choice(roles), rng.choice(texts)) for k in range(length)]


@pytest.mark.parametrize("chunk", [3, 1024])
def test_repairs_match_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(C, "CHUNK", chunk)
    rng = random.Random(chunk)
    conversations = {k: made_up(rng, rng.choice([1, 2, 3, 5, 8, 40])) for k in range(150)}
    rows = [(k, n + (n > 2), role, text, 1, "c", "r") for k, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    report, repaired = C.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {row.conv_id: row for row in report.collect()}
    hashes = {row.conv_id: row.sha256 for row in C.conversation_hashes(repaired).collect()}
    assert len(found) == report.count() == len(conversations)
    for k, turns in conversations.items():
        cost, audit, left = expected(turns)
        assert (found[k].cost, found[k].audit) == (cost, audit), turns
        assert hashes.get(k) == (hashlib.sha256("\n".join(left).encode()).hexdigest() if left else None)
        faults = [fault_of(*turn, set(turns[:n])) for n, turn in enumerate(turns)]
        assert [found[k].blank, found[k].duplicate, found[k].truncated] == [faults.count(name) for name in ("blank", "duplicate", "truncated")]
        assert found[k].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        assert found[k].gaps == (len(turns) > 3)


def test_odd_rows(spark):
    # made-up turns: nulls everywhere, one row delivered many times, turns that share a number
    rows = [(None, None, None, None), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."), *[(1, 5, "user", "Again.")] * 50, (2, None, "user", "One."), (2, 1, "assistant", "Two."), (3, 1, "user", ""), (3, 1, "user", "")]
    report, repaired = C.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {row.conv_id: (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit) for row in report.collect()}
    assert found == {
        None: (0, 1, 0, 0, 0, 2, "D"),
        1: (2, 0, 49, 0, 49, 100, "KKD" + "D" * 49),
        2: (0, 0, 0, 0, 0, 0, "KK"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
    }
    assert sorted((row.conv_id, row.role, row.text) for row in repaired.collect()) == [(1, "assistant", "Hi."), (1, "user", "Hello."), (2, "assistant", "Two."), (2, "user", "One.")]


def test_no_turns(spark):
    report, repaired = C.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == C.conversation_hashes(repaired).count() == 0
