"""Repair of conversations against a search over all edits in order of cost."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from credit_engine.llm.dialogue import cheapest_edits, plan_repairs, repair_report, repaired_turns

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_edits(turns):
    """Uniform-cost search over (cost, edits): the first whole conversation is cheapest and ASCII-least."""
    heap = [(0, "", 0, "")]
    done = set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        for new in FOLLOWS[last].replace("s", ""):
            heapq.heappush(heap, (cost + 3, edits + "I", at, new))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if turn != "x":
                extra = 3 * turn.isupper()
                if turn.lower() in FOLLOWS[last]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, turn.lower()))
                for new in FOLLOWS[last].replace("s", ""):
                    heapq.heappush(heap, (cost + extra + 3, edits + "R", at + 1, new))


def test_all_short_conversations():
    for n in range(4):
        for turns in itertools.product("suaoSUAOx", repeat=n):
            assert cheapest_edits("".join(turns)) == plain_edits(turns), turns


def test_long_conversations():
    draw = random.Random(5)
    for n in (9, 30, 60, 400):
        for kinds in ("suaoSUAOx", "u", "ua", "uuuaU", "x", "s"):
            turns = "".join(draw.choice(kinds) if draw.random() < 0.3 or len(kinds) < 3 else "ua"[i % 2] for i in range(n))
            assert cheapest_edits(turns) == plain_edits(turns)


#: Turns made up for the test: conversation, turn, role, text.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 3, "user", "Two. "), (2, 4, "assistant", "Three"), (2, 4, "assistant", "Three"), (2, None, "user", "\n"),
    (3, None, None, None), (None, 1, "user", "No key."), (None, 2, "user", "No key."), (4, 5, "assistant", "é" * 100_000 + "."), (5, 0, "", "Odd role."),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*t, "extra", 1) for t in TURNS], "conv_id long, turn long, role string, text string, plan string, key int")


def test_report(turns):
    got = {r[0]: tuple(r)[1:] for r in repair_report(turns).collect()}
    sha = lambda *said: hashlib.sha256("\n".join(said).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hello?", "assistant:Hi!")),
        2: (2, 1, 1, 1, 3, 14, "DKIKKD", sha("user:One.", "assistant:", "user:Two. ", "assistant:Three")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        None: (0, 0, 1, 0, 1, 7, "KDI", sha("user:No key.", "assistant:")),
        4: (0, 0, 0, 0, 0, 3, "IK", sha("user:", "assistant:" + "é" * 100_000 + ".")),
        5: (0, 0, 0, 0, 0, 4, "D", sha("")),
    }


def test_repaired_turns_are_whole(turns):
    plans = plan_repairs(turns)
    rows = repaired_turns(turns, plans).orderBy("key", "position").collect()
    for _, group in itertools.groupby(rows, lambda r: r.key):
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in group))
    assert {(r.role, r.text, r.edit) for r in rows if r.key == 4 and r.edit == "I"} == {("user", "", "I")}


def test_no_conversations(turns):
    assert repair_report(turns.limit(0)).count() == 0
