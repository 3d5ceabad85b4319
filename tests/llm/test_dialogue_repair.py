"""Conversation repair against a search through all edits. The turns are made up for the tests."""

import hashlib
import random

import pytest

from shopfloor.llm import dialogue_repair
from shopfloor.llm.dialogue_repair import cheapest_edits

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def every_repair(turns, order):
    """(cost, edits) of every way to turn ``turns`` into exactly ``order``."""
    if not turns and not order:
        yield 0, ""
    if turns:
        yield from ((4 + c, "D" + e) for c, e in every_repair(turns[1:], order))
    if order and order[0] != "s":
        yield from ((3 + c, "I" + e) for c, e in every_repair(turns, order[1:]))
    if turns and order and turns[0][1] not in ("blank", "duplicate"):
        extra = 3 * (turns[0][1] == "truncated")
        if turns[0][0] == order[0]:
            yield from ((extra + c, "K" + e) for c, e in every_repair(turns[1:], order[1:]))
        elif order[0] != "s":
            yield from ((3 + extra + c, "R" + e) for c, e in every_repair(turns[1:], order[1:]))


def cheapest(turns):
    orders = [""] + [s + "ua" * n for s in ("", "s") for n in range(1, len(turns) // 2 + 2)]
    return min(r for order in orders for r in every_repair(turns, order))


def random_turns(seed, n):
    pick = random.Random(seed)
    return [(pick.choice("uuaaas t"), pick.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n)]


def cost(turns, edits):
    left, total = iter(turns), 0
    for e in edits:
        fault = "" if e == "I" else next(left)[1]
        total += COSTS[e] + 3 * (fault == "truncated" and e != "D")
    return total


@pytest.mark.parametrize("size", [1, 2, 5])
def test_edits_are_the_cheapest_of_all_whatever_the_blocks(size):
    for seed in range(300):
        turns = random_turns(seed, seed % 6 + 1)
        found = list(cheapest_edits(iter([turns[i : i + size] for i in range(0, len(turns), size)])))
        edits = "".join(e for e, _ in found)
        assert (cost(turns, edits), edits) == cheapest(turns), turns


def test_blocks_of_long_conversations_make_no_difference():
    for seed in range(6):
        turns = random_turns(seed, 40)
        whole = list(cheapest_edits(iter([turns])))
        for size in (3, 16):
            assert list(cheapest_edits(iter([turns[i : i + size] for i in range(0, 40, size)]))) == whole


def test_reports(spark):
    rows = [
        (1, 0, "user", "Hi!"),
        (1, 1, "assistant", "Hello."),
        (2, None, None, None),
        (2, 0, "system", "Be kind."),
        (2, 3, "assistant", "cut of"),
        (2, 3, "assistant", "cut of"),
        (3, 0, "user", " \n"),
        (None, 0, "user", "Who? "),
    ]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "conv_id long, turn long, role string, text string, place string, fault string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, None, 9)], "conv_id long")
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:] for r in dialogue_repair.report(table, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi!", "assistant:Hello.")),
        2: (2, 1, 1, 1, 3, 14, "DKIKD", sha("system:Be kind.", "user:", "assistant:cut of")),
        3: (0, 1, 0, 0, 0, 4, "D", sha()),
        None: (0, 0, 0, 0, 0, 3, "KI", sha("user:Who? ", "assistant:")),
        9: (0, 0, 0, 0, 0, 0, "", sha()),
    }
    none = table.filter("false")
    assert dialogue_repair.report(none, none).count() == 0
    edits = dialogue_repair.repair(dialogue_repair.inspect(table)).filter("conv_id = 2").orderBy("step").collect()
    assert [(r.edit, r.role, r.text) for r in edits][1:4] == [("K", "system", "Be kind."), ("I", "user", ""), ("K", "assistant", "cut of")]


def test_a_conversation_of_many_turns(spark):
    rows = [(7, i, "user" if i % 3 else "assistant", f"Line {i}.") for i in range(3000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = dialogue_repair.report(table, table).first()
    turns = [(r[2][0], "") for r in rows]
    assert cost(turns, row.audit) == row.cost and row.gaps == 0
    assert (3000 + row.audit.count("I") - row.audit.count("D")) % 2 == 0
