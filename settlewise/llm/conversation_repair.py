"""Repair the turn structure of conversations with the cheapest edits.

A whole conversation is empty, or it has an optional system turn followed by
pairs of a user turn and an assistant turn. Turns can be kept (K), deleted (D) or
given another role (R), and empty turns can be inserted (I). Iterative-deepening
A* finds the cheapest edits: a depth-first search tries them in alphabetical
order and turns back where the cost so far and the least cost of the rest exceed
a bound, which then rises to the least cost that went beyond it. Places from
which a budget has failed are not searched again with the same budget or less.
The first whole conversation found is thus the cheapest, and among equals the
one whose edits come first in the alphabet.

Only a few bytes per turn are gathered for the search; texts stay in rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, DELETE, INSERT, RELABEL = "K", "D", "I", "R"
DELETE_COST, INSERT_COST, RELABEL_COST, CUT_OFF_COST = 2, 5, 1, 5

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

ROLES = {"u": "user", "a": "assistant"}
# Initials of the roles that may follow a turn of a role; a conversation may end before a user turn.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
WHOLE = ("", "a")

PLAN = (
    "conv_id {id}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired array<struct<position int, role string>>"
)


class Turn(NamedTuple):
    initial: str
    faulty: bool  # blank or repeated, so it has to go
    cut_off: bool  # ends within a sentence


def _new_role(last: str) -> str:
    """Initial of the role that an inserted or relabelled turn gets after a turn of role ``last``."""
    return "a" if last == "u" else "u"


def least_costs(turns: list[Turn]) -> dict[str, list[int]]:
    """For each role of the turn before, a lower bound of the cost of repairing the turns from each place on.

    It is the exact cost if a system turn were allowed to stand alone.
    """
    # Costs of the rest before a reply, before a user turn and at the start, from the last place backwards.
    reply, user, start = [INSERT_COST], [0], [0]
    for turn in reversed(turns):
        before_reply, before_user, at_start = (costs[-1] + DELETE_COST for costs in (reply, user, start))
        if not turn.faulty:
            stays = CUT_OFF_COST * turn.cut_off
            as_user = reply[-1] + stays + RELABEL_COST * (turn.initial != "u")
            before_reply = min(before_reply, user[-1] + stays + RELABEL_COST * (turn.initial != "a"))
            before_user = min(before_user, as_user)
            at_start = min(at_start, as_user)
            if turn.initial == "s":
                at_start = min(at_start, user[-1] + stays)
        reply.append(min(before_reply, before_user + INSERT_COST))
        user.append(min(before_user, before_reply + INSERT_COST))
        start.append(min(at_start, reply[-1] + INSERT_COST))
    return {"": start[::-1], "s": user[::-1], "u": reply[::-1], "a": user[::-1]}


def _edits(turns: list[Turn], place: int, last: str) -> Iterator[tuple[str, int, str, int]]:
    """The edits possible at a place, in alphabetical order: edit, next place, role of the last turn, cost."""
    turn = turns[place] if place < len(turns) else None
    if turn:
        yield DELETE, place + 1, last, DELETE_COST
    yield INSERT, place, _new_role(last), INSERT_COST
    if turn and not turn.faulty:
        stays = CUT_OFF_COST * turn.cut_off
        if turn.initial and turn.initial in FOLLOWING[last]:
            yield KEEP, place + 1, turn.initial, stays
        yield RELABEL, place + 1, _new_role(last), RELABEL_COST + stays


def _search(turns: list[Turn], rest: dict[str, list[int]], bound: int) -> tuple[str | None, int]:
    """The first edits within ``bound`` that leave a whole conversation, or else the least cost beyond it."""
    failed: dict[tuple[int, str], int] = {}
    beyond = None
    path: list[str] = []
    stack = [(0, "", 0, _edits(turns, 0, ""))]
    while stack:
        place, last, spent, edits = stack[-1]
        if place == len(turns) and last in WHOLE:
            return "".join(path), bound
        for edit, then, role, cost in edits:
            least = spent + cost + rest[role][then]
            if least > bound:
                beyond = least if beyond is None else min(beyond, least)
            elif failed.get((then, role), -1) < bound - spent - cost:
                path.append(edit)
                stack.append((then, role, spent + cost, _edits(turns, then, role)))
                break
        else:
            failed[place, last] = max(failed.get((place, last), -1), bound - spent)
            stack.pop()
            if path:
                path.pop()
    return None, beyond


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make ``turns`` a whole conversation."""
    rest = least_costs(turns)
    found, bound = None, rest[""][0]
    while found is None:
        found, bound = _search(turns, rest, bound)
    return bound, found


def repaired_turns_of(turns: list[Turn], edits: str) -> list[tuple[int | None, str | None]]:
    """Each turn of the repaired conversation: its position from 1 among the old ones, null if new, and its role, null if kept."""
    out, place, last = [], 0, ""
    for edit in edits:
        place += edit != INSERT
        if edit == KEEP:
            last = turns[place - 1].initial
            out.append((place, None))
        elif edit != DELETE:
            last = _new_role(last)
            out.append((place if edit == RELABEL else None, ROLES[last]))
    return out


def _in_order(turns: DataFrame) -> DataFrame:
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("position", F.row_number().over(order))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults of every conversation, its cheapest repair and what that costs, one row per ``conv_id``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns stand in order of ``turn``, nulls first, those of equal number
    by role and text. Null roles and texts are empty.

    A turn's first fault counts: ``blank``, ``duplicate`` (role and text stood
    earlier) or ``truncated`` (the last sign ends no sentence). Blank and repeated
    turns have to be deleted. ``gaps`` are numbers missing between the least and
    the greatest ``turn``, ``illegal`` the neighbours whose roles cannot follow
    each other. ``audit`` holds the initials of the edits in order, ``repaired``
    the turns that they leave (see ``repaired_turns``). An empty table gives an
    empty one.
    """
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    marks = F.struct(
        "position",
        F.substring("role", 1, 1).alias("initial"),
        (body == "").alias("blank"),
        (~F.right(body, F.lit(1)).isin(*SENTENCE_ENDS)).alias("cut_off"),
        F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")).alias("content"),
    )
    present = F.max("turn") - F.min("turn") + 1 - F.size(F.array_distinct(F.collect_list("turn")))
    grouped = _in_order(turns).groupBy("conv_id").agg(
        F.coalesce(present, F.lit(0)).cast("bigint").alias("gaps"), F.sort_array(F.collect_list(marks)).alias("marks")
    )
    schema = StructType.fromDDL(PLAN.format(id=turns.schema["conv_id"].dataType.simpleString()))
    types = to_arrow_schema(schema)

    def plan(marks: list[dict]) -> dict:
        seen, rows = set(), []
        counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        for m in marks:
            fault = "blank" if m["blank"] else "duplicate" if m["content"] in seen else "truncated" if m["cut_off"] else None
            seen.add(m["content"])
            if fault:
                counts[fault] += 1
            rows.append(Turn(m["initial"], fault in ("blank", "duplicate"), fault == "truncated"))
        illegal = sum(not b.initial or b.initial not in FOLLOWING.get(a.initial or "?", "") for a, b in zip(rows, rows[1:]))
        cost, audit = cheapest_edits(rows)
        repaired = [{"position": p, "role": role} for p, role in repaired_turns_of(rows, audit)]
        return counts | {"illegal": illegal, "cost": cost, "audit": audit, "repaired": repaired}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans = [plan(m) for m in batch.column("marks").to_pylist()]
            found = {name: [p[name] for p in plans] for name in types.names[2:]}
            columns = {"conv_id": batch.column("conv_id"), "gaps": batch.column("gaps")} | found
            yield pa.RecordBatch.from_pydict(columns, schema=types)

    return grouped.mapInArrow(search, schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` from 0, ``role`` and ``text``; new turns are empty."""
    kept = plans.select("conv_id", F.posexplode("repaired").alias("place", "kept")).select(
        "conv_id", "place", F.col("kept.position").alias("position"), F.col("kept.role").alias("new_role")
    )
    old = _in_order(turns).drop("turn")
    return kept.join(old, ["conv_id", "position"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
