"""Repair of damaged conversations with the fewest changes.

A whole conversation is an optional system turn, then user and assistant in
turn, ending with the assistant.  Turns can be kept, given another role or
deleted, and empty turns can be inserted; each edit has its cost.  The edits
are searched by iterative deepening A*: depth first in the order of the edit
letters, under a bound that rises to the least estimate that exceeded it.  What
failed is kept as a proven lower bound per place and role state, so no failed
state is searched twice with the same budget.  The first path that ends a
whole conversation is therefore the cheapest and, among equals, the first in
ASCII order.

The search sees a few bytes per turn.  The texts only stream past once the
edits are known, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, INSERT, RETITLE, UNFINISHED = 4, 3, 3, 3

#: State after each role initial: 0 nothing yet, 1 system, 2 user, 3 assistant. 0 and 3 may end a conversation.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WANTED = {0: "u", 1: "u", 2: "a", 3: "u"}
_NAMES = {"u": "user", "a": "assistant"}
_SPACE = r"\x20\x09-\x0D"
_ROWS = 4096


def _floors(turns: str) -> list[int]:
    """For every place and state the least that the turns from there on can cost.

    Each turn counts with its own cheapest edit; a system turn can stay only
    where nothing stands before it.  Two neighbours of the same role need
    another edit at one of them or between them; pairs that share no turn add up.
    """
    own, pairs, fewer_pairs, after, opening = 0, 0, 0, "o", 0
    floors = [[0] * 4]
    for turn in reversed(turns):
        role, unfinished = turn.lower(), turn.isupper()
        own += DELETE if turn == "x" else min(DELETE, UNFINISHED * unfinished + RETITLE * (role in "os"))
        opening = max(opening, (role == "s") * (DELETE - UNFINISHED if unfinished else RETITLE))
        if turn != "x":
            same = role == after.lower() and role in "ua"
            extra = same and (DELETE - UNFINISHED if unfinished or after.isupper() else INSERT)
            pairs, fewer_pairs, after = max(pairs, fewer_pairs + extra), pairs, turn
        floors.append([own + pairs - opening] + [own + pairs] * 3)
    return [floor for place in reversed(floors) for floor in place]


def _edits(turns: str, place: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits in ASCII order: letter, cost, next place, next state."""
    wanted = _WANTED[state]
    if place < len(turns):
        yield "D", DELETE, place + 1, state
    yield "I", INSERT, place, _NEXT[state, wanted]
    if place < len(turns) and turns[place] != "x":
        role, cost = turns[place].lower(), UNFINISHED * turns[place].isupper()
        if (state, role) in _NEXT:
            yield "K", cost, place + 1, _NEXT[state, role]
        if role != wanted:
            yield "R", cost + RETITLE, place + 1, _NEXT[state, wanted]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation whole.

    One letter per turn: ``s``, ``u``, ``a`` or ``o`` for system, user,
    assistant or another role, upper case if its text is unfinished, and ``x``
    if it must go.
    """
    if not turns:
        return 0, ""
    proven = _floors(turns)
    while True:
        bound = proven[0]
        path: list[tuple[str, int]] = []
        searched = [[0, 0, bound, _edits(turns, 0, 0), math.inf]]
        while searched:
            place, state, budget, edits, least = searched[-1]
            step = next(edits, None)
            if step is None:
                searched.pop()
                needed = proven[4 * place + state] = max(budget + 1, least)
                if searched:
                    searched[-1][4] = min(searched[-1][4], path.pop()[1] + needed)
                continue
            letter, cost, to, role = step
            left, needed = budget - cost, proven[4 * to + role]
            if needed > left:
                searched[-1][4] = min(least, cost + needed)
                continue
            path.append((letter, cost))
            if to == len(turns) and role in (0, 3):
                return bound, "".join(letter for letter, _ in path)
            proven[4 * to + role] = left + 1  # coming back here with less to spend can't help
            searched.append([to, role, left, _edits(turns, to, role), math.inf])


_remembered = lru_cache(1 << 15)(cheapest_edits)


def _without_nulls(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """``key, turn, role, text`` and two hashes that order the rows of one turn."""
    role_of, text_of = (F.coalesce(turns[f"`{c}`"].cast("string"), F.lit(" ")) for c in (role, text))
    return turns.select(
        turns[f"`{key}`"].alias("key"), turns[f"`{turn}`"].cast("long").alias("turn"), role_of.alias("role"), text_of.alias("text"),
        F.xxhash64(role_of, text_of).alias("h1"), F.xxhash64(text_of, role_of, F.lit(1)).alias("h2"),
    )


_ORDER = ["turn", "role", "h1", "h2"]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, _ROWS).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, _ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part), schema)], schema=schema)


def _plan(key: object, turns: Iterable[tuple]) -> tuple:
    """Counts of the faults of one conversation, and its edits."""
    letters, seen = [], set()
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal = distinct = 0
    first = last = before = None
    for _, turn, role, h1, h2, blank, finished in turns:
        if turn is not None:
            distinct += turn != last
            first, last = turn if first is None else first, turn
        fault = "blank" if blank else "duplicate" if (h1, h2) in seen else None if finished else "truncated"
        seen.add((h1, h2))
        if fault:
            faults[fault] += 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        letter = before if before in ("s", "u", "a") else "o"
        letters.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    cost, audit = (_remembered if len(letters) <= 64 else cheapest_edits)("".join(letters))
    gaps = 0 if first is None else last - first + 1 - distinct
    return key, gaps, *faults.values(), illegal, cost, audit


_PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults and cheapest repair of each conversation, one row per ``key``.

    Turns are taken by number, nulls first; turns of one number by role, then
    in a fixed order.  Columns: missing turn numbers between the first and the
    last (``gaps``), turns without a word (``blank``), with the role and text
    of an earlier one (``duplicate``) or without an end mark (``truncated``),
    neighbours whose roles don't follow each other (``illegal``), the ``cost``
    of the repair and its edits (``audit``): K keep, R change the role, D
    delete, I insert an empty turn.

    A null role or text counts as one space, so it is no role and no text.  A
    null key is a conversation of its own.  Other columns are ignored, and an
    empty table has no conversations.
    """
    rows = _without_nulls(turns, key, turn, role, text)
    light = rows.select(
        "key", "turn", "role", "h1", "h2",
        (~F.col("text").rlike(f"[^{_SPACE}]")).alias("blank"),
        F.col("text").rlike(rf"[.!?][{_SPACE}]*\z").alias("finished"),
    )
    schema = f"key {rows.schema['key'].dataType.simpleString()}, {_PLAN}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((_plan(k, group) for k, group in groupby(_rows(batches), itemgetter(0))), arrow)

    return light.repartition("key").sortWithinPartitions("key", *_ORDER).mapInArrow(plan, schema)


def _apply(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Carry out the edits on the turns: role, text and edit of each turn that results."""
    state = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = _NAMES[_WANTED[state]]
        state = _NEXT[state, role[:1]]
        yield role, text, edit


def _repaired(turns: DataFrame, plans: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """The rows of each conversation in order, behind a first row that holds its plan."""
    rows = _without_nulls(turns, key, turn, role, text)
    heads = plans.select("key", F.struct(*plans.columns[1:]).alias("plan"))
    both = heads.unionByName(rows, allowMissingColumns=True)
    ordered = both.repartition("key").sortWithinPartitions("key", F.col("plan").isNull(), *_ORDER)
    return ordered.select("key", "plan", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: ``key, position`` (from 0)``, role, text, edit``.

    ``plans`` is the result of :func:`plan_repairs` for the same rows.
    """
    rows = _repaired(turns, plans, key, turn, role, text)
    schema = f"key {rows.schema['key'].dataType.simpleString()}, position long, role string, text string, edit string"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for k, group in groupby(_rows(batches), itemgetter(0)):
            audit = next(group)[1]["audit"]
            for position, result in enumerate(_apply(audit, (row[2:] for row in group))):
                yield k, position, *result

    return rows.mapInArrow(lambda batches: _batches(edited(batches), arrow), schema)


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The columns of :func:`plan_repairs` and ``repaired_sha256`` of each repaired conversation.

    The hash covers ``role:text`` of the repaired turns, joined by line feeds.
    """
    rows = _repaired(turns, plan_repairs(turns, key, turn, role, text), key, turn, role, text)
    schema = f"key {rows.schema['key'].dataType.simpleString()}, {_PLAN}, repaired_sha256 string"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for k, group in groupby(_rows(batches), itemgetter(0)):
            plan, sha, between = next(group)[1], hashlib.sha256(), b""
            for name, said, _ in _apply(plan["audit"], (row[2:] for row in group)):
                sha.update(between + f"{name}:{said}".encode("utf-8", "surrogatepass"))
                between = b"\n"
            yield k, *plan.values(), sha.hexdigest()

    return rows.mapInArrow(lambda batches: _batches(hashed(batches), arrow), schema)
