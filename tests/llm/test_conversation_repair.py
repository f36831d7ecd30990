"""Conversation repair against trying every edit, on chats made up for the tests."""

from __future__ import annotations

import functools
import random
import re

import pytest

from settlewise.llm import conversation_repair as repair
from settlewise.llm.conversation_repair import Turn

TURNS = "conv_id long, turn long, role string, text string"


def every_repair(turns: list[Turn]) -> tuple[int, str]:
    """Least cost and edits over all sequences of edits with at most two insertions."""

    @functools.cache
    def options(place: int, inserts: int) -> list[tuple[int, str, str]]:
        found = [(0, "", "")] if place == len(turns) else []
        if inserts:
            found += [(c + 5, "I" + e, r + roles) for r in "ua" for c, e, roles in options(place, inserts - 1)]
        if place < len(turns):
            turn, rest = turns[place], options(place + 1, inserts)
            found += [(c + 2, "D" + e, roles) for c, e, roles in rest]
            if not turn.faulty:
                more = 5 * turn.cut_off
                found += [(c + more, "K" + e, (turn.initial or "?") + roles) for c, e, roles in rest]
                found += [(c + more + 1, "R" + e, r + roles) for r in "ua" for c, e, roles in rest]
        return found

    return min((c, e) for c, e, roles in options(0, 2) if re.fullmatch(r"(s?(ua)+)?", roles))


def test_edits_equal_the_least_of_all():
    rng = random.Random(2)
    for _ in range(400):
        turns = [Turn(rng.choice("suuuaaat "), rng.random() < 0.15, rng.random() < 0.25) for _ in range(rng.randint(0, 5))]
        turns = [t._replace(cut_off=t.cut_off and not t.faulty) for t in turns]
        assert repair.cheapest_edits(turns) == every_repair(turns), turns


def test_the_bound_rises_when_a_system_turn_is_left_alone():
    alone = [Turn("s", False, False)]
    assert repair.least_costs(alone)[""][0] == 0 and repair.cheapest_edits(alone) == (2, "D")
    # With the answer cut off, the two turns before it make a pair of their own.
    assert repair.cheapest_edits([Turn("s", False, False), Turn("u", False, False), Turn("a", False, True)]) == (4, "RRD")


def test_a_very_long_conversation_is_repaired():
    rng = random.Random(3)
    turns = [Turn(rng.choice("ua"), rng.random() < 0.1, False) for _ in range(50_000)]
    cost, edits = repair.cheapest_edits(turns)
    roles = [role or {"u": "user", "a": "assistant"}[turns[p - 1].initial] for p, role in repair.repaired_turns_of(turns, edits)]
    assert roles == ["user", "assistant"] * (len(roles) // 2) and cost == repair.least_costs(turns)[""][0]


@pytest.fixture(scope="module")
def chats(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi! \n"),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 2, "assistant", "\t"), (2, 3, "assistant", "cut off"),
        (3, None, None, None), (3, 0, "user", "Yes."), (3, 0, "user", "Yes."), (3, 1, "tool", "No."),
        (4, None, "system", "Alone."),
    ]
    return spark.createDataFrame([(*r, "own") for r in rows], TURNS + ", position string")


def test_faults_and_edits_of_whole_conversations(spark, chats):
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in repair.plan_repairs(chats).collect()}
    assert found == {
        1: (2, 0, 0, 0, 0, 0, "KKK"),
        2: (0, 1, 0, 1, 2, 5, "KRDD"),
        3: (0, 1, 1, 0, 3, 5, "DKDR"),
        4: (0, 0, 0, 0, 0, 2, "D"),
    }
    assert repair.plan_repairs(chats.limit(0)).collect() == []


def test_repaired_turns_keep_their_texts(spark, chats):
    plans = repair.plan_repairs(chats)
    rows = sorted(tuple(r) for r in repair.repaired_turns(chats, plans).collect())
    assert rows == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi! \n"),
        (2, 0, "user", "One."), (2, 1, "assistant", "Two."), (3, 0, "user", "Yes."), (3, 1, "assistant", "No."),
    ]
