"""Conversation repair against all ways of editing. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest

from tradejot.llm.turn_repair import cheapest_edits, judged_turns, repair_report, repaired_roles

TURNS = "conv_id long, turn long, role string, text string"


def _all_ways(turns: str, inserts: int):
    """Every way to edit ``turns`` with at most so many inserted turns: cost, initials and the roles' initials."""
    if inserts:
        for role in "ua":
            for cost, edits, roles in _all_ways(turns, inserts - 1):
                yield cost + 5, "I" + edits, role + roles
    if not turns:
        yield 0, "", ""
        return
    left = 5 * turns[0].isupper()
    for cost, edits, roles in _all_ways(turns[1:], inserts):
        yield cost + 2, "D" + edits, roles
        if turns[0] != "-":
            yield cost + left, "K" + edits, turns[0].lower() + roles
            for role in "ua":
                yield cost + left + 1, "R" + edits, role + roles


@pytest.mark.parametrize("length", range(5))
def test_cheapest_edits_equal_all_ways(length):
    for turns in map("".join, itertools.product("suaxUA-" if length < 4 else "suaU-", repeat=length)):
        sound = [(cost, edits) for cost, edits, roles in _all_ways(turns, 1) if re.fullmatch("(s?(ua)+)?", roles)]
        assert cheapest_edits(turns) == min(sound), turns


def test_inserts_when_deleting_costs_more(monkeypatch):
    monkeypatch.setattr("tradejot.llm.turn_repair.DELETE", 9)
    for turns in ("a", "u", "s", "sa", "uaa", "uua", "-"):
        ways = [(cost + 7 * edits.count("D"), edits) for cost, edits, roles in _all_ways(turns, 3) if re.fullmatch("(s?(ua)+)?", roles)]
        assert cheapest_edits(turns) == min(ways), turns
    assert repaired_roles("a", "IK") == [(None, "user"), (1, None)]


def test_long_conversation():
    cost, audit = cheapest_edits("ua" * 2000 + "a" + "ua" * 2000)
    assert cost == 2 and len(audit) == 8001 and audit.count("D") == 1


def _digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report(spark):
    rows = [
        (1, None, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 5, "assistant", "Hello. \n"),
        (2, 0, "user", " \t"), (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 2, "assistant", "Because"),
        (3, None, None, None), (None, 1, "user", "Nobody's."), (4, 0, "user", "Ü."), (4, 1, "tool", "Ü."),
        (5, 0, "user", "\x85"),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], f"{TURNS}, place string, fault int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in (1, 2, 3, 4, 5, 9, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(table, ids).collect()}
    assert got == {
        1: (2, 0, 0, 0, 0, 0, "KKK", _digest("system:Be kind.", "user:Hi!", "assistant:Hello. \n")),
        2: (0, 1, 1, 1, 2, 8, "DDDD", _digest()),
        3: (0, 1, 0, 0, 0, 2, "D", _digest()),
        4: (0, 0, 0, 0, 1, 1, "KR", _digest("user:Ü.", "assistant:Ü.")),
        5: (0, 0, 0, 1, 0, 2, "D", _digest()),
        9: (0, 0, 0, 0, 0, 0, "", _digest()),
    }
    assert judged_turns(table).filter("conv_id = 2").count() == 4
    assert repair_report(table.limit(0)).count() == 0
