"""Repairs conversations so that user and assistant take turns, at the least cost.

A repaired conversation is empty, or an optional system turn followed by one or more
pairs of a user and an assistant turn.  For every length there is just one such order of
roles, so the turns are aligned with the order of each length that can still be cheapest,
by the edit-distance table of Wagner and Fischer.  Ukkonen's observation keeps a table to a
band: the cheapest repair so far says how far a better one can stray from the diagonal.
Each table is traced back to its edits, and of equally cheap repairs the one whose edits
come first in ASCII order wins.

Edits, with their costs: Keep 0, Rerole (to user or assistant) 3, Delete 4 and Insert (an
empty user or assistant turn) 3.  Blank and duplicate turns must go; a truncated turn that
stays adds 3.

Spark numbers the turns and finds their faults; only initials of roles and faults pass
through Python.  Long conversations are aligned in blocks: for each place in the order of roles that a
block may end at, the cheapest edits up to there are kept.  A conversation of any length
thus takes time in proportion to its turns, and some 20 bytes of memory for each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that are aligned in one table.
BLOCK = 32
FAR = 1 << 60
SPACE = r"[\x20\x09-\x0D]"

#: (initial, fault) of a turn.
Turn = tuple[str, str]
#: Cheapest edits up to a block's end: cost, a string that sorts like the edits, and (before, edits, roles).
Path = tuple[int, str, tuple | None]


def fitting(turn: Turn, role: str) -> int:
    """What it costs to let a turn stay with the given role."""
    initial, fault = turn
    if fault in ("blank", "duplicate") or (role == "s" and initial != "s"):
        return FAR
    return (initial != role) * REROLE + (fault == "truncated") * TRUNCATED


def align(turns: list[Turn], roles: str, limit: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest repair that leaves exactly ``roles``; None if it costs more than ``limit``."""
    n, m = len(turns), len(roles)
    drift = m - n
    if max(INSERT * drift, -DELETE * drift) > limit:
        return None
    low, high = -((limit - INSERT * drift) // (INSERT + DELETE)), (limit + DELETE * drift) // (INSERT + DELETE)
    rest = [[FAR] * (m + 2) for _ in range(n + 2)]  # cost of the edits after i turns and j roles
    for i in range(n, -1, -1):
        here, below = rest[i], rest[i + 1]
        fits = {r: fitting(turns[i], r) for r in "sua"} if i < n else dict.fromkeys("sua", FAR)
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            if j == m:
                here[j] = below[j] + DELETE if i < n else 0
            else:
                insert = here[j + 1] + INSERT if roles[j] != "s" else FAR
                here[j] = min(below[j] + DELETE, insert, below[j + 1] + fits[roles[j]])
    if rest[0][0] > limit:
        return None
    i = j = 0
    edits = []
    while i < n or j < m:
        cost = rest[i][j]
        if i < n and rest[i + 1][j] + DELETE == cost:
            edits.append("D")
            i += 1
        elif j < m and roles[j] != "s" and rest[i][j + 1] + INSERT == cost:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i][0] == roles[j] else "R")
            i, j = i + 1, j + 1
    return rest[0][0], "".join(edits)


def _orders(last: str, length: int) -> list[str]:
    """The orders of ``length`` roles that may follow the role ``last``; none has been before if it is empty."""
    pairs = ("au" if last == "u" else "ua") * (length // 2 + 1)
    return [pairs[:length]] + (["s" + pairs[: length - 1]] if not last and length else [])


def extend(paths: dict[str, Path], turns: list[Turn], final: bool) -> dict[str, Path]:
    """The cheapest paths through one more block, by the last role of what they leave.

    After the ``final`` block nothing, or an assistant turn, must come last.
    """
    found: dict[str, Path] = {}
    for last, (spent, key, _) in sorted(paths.items(), key=lambda p: p[1][0]):
        lengths = sorted(range(len(turns) + 1), reverse=True)
        longer = len(turns)
        while lengths:
            length = lengths.pop(0)
            for roles in _orders(last, length):
                end = roles[-1:] or last
                if final and end not in ("", "a"):
                    continue
                limit = found[end][0] - spent if end in found else FAR // 4
                if limit < 0 or not (aligned := align(turns, roles, min(limit, DELETE * len(turns) + (INSERT + TRUNCATED) * (length + 2)))):
                    continue
                path = (spent + aligned[0], key + aligned[1], (paths[last][2], aligned[1], roles))
                if end not in found or path[:2] < found[end][:2]:
                    found[end] = path
            if length == longer:  # the longest so far: try one more while inserting that many turns may pay
                longer += 1
                ends = ("a",) if final else ("u", "a")
                if any(e not in found or spent + INSERT * (longer - len(turns)) <= found[e][0] for e in ends):
                    lengths.insert(0, longer)
    return _with_short_keys(found)


def _with_short_keys(paths: dict[str, Path]) -> dict[str, Path]:
    """The same paths with keys as short as possible that sort alike, also when edits are added to them."""
    short, root, rank = {}, None, 0
    for end, (cost, key, steps) in sorted(paths.items(), key=lambda p: p[1][1]):
        if root is None or not key.startswith(root):
            root, rank = key, rank + 1
        short[end] = (cost, f"{rank}{key[len(root) :]}", steps)
    return short


def cheapest_edits(blocks: Iterator[list[Turn]]) -> Iterator[tuple[str, str]]:
    """(edit, role left by it or "") for one conversation, given in blocks of turns."""
    paths: dict[str, Path] = {"": (0, "", None)}
    held = next(blocks, None)
    while held is not None:
        following = next(blocks, None)
        paths = extend(paths, held, following is None)
        held = following
    steps = min((p for end, p in paths.items() if end in ("", "a")), key=lambda p: p[:2])[2]
    parts = []
    while steps:
        parts.append(steps[1:])
        steps = steps[0]
    for edits, roles in reversed(parts):
        left = iter(roles)
        for edit in edits:
            yield edit, "" if edit == "D" else next(left)


def inspect(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place, fault, illegal) for rows (conv_id, turn, role, text).

    ``place`` counts a conversation's rows from 1, by turn (nulls first), role and text.
    ``fault`` is blank, duplicate (role and text were there before), truncated (the last
    character is no full stop, exclamation or question mark) or empty; ``illegal`` says
    that the roles of this row and the one before can't follow each other.  A null role or
    text counts as one space; rows with a null conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    pair = F.concat(F.lag(_initial("role")).over(order), _initial("role"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), "truncated")
        .otherwise("")
    )
    return (
        turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
        .repartition("conv_id")
        .select("*", F.row_number().over(order).alias("place"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))
        .select("conv_id", "turn", "role", "text", "place", fault.alias("fault"), "illegal")
    )


def _initial(role: str) -> Column:
    return F.substring(role, 1, 1)


def repair(inspected: DataFrame) -> DataFrame:
    """One row for each edit of each conversation: (conv_id, step, edit, place, fault, role, text).

    ``step`` counts the edits; ``place`` is that of the turn that is kept, reroled or
    deleted.  ``role`` and ``text`` are those of the repaired turn, null where a turn is deleted.
    """

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        held = next(rows, None)

        def blocks() -> Iterator[list[Turn]]:
            nonlocal held
            conv, block = held[0], []
            while held is not None and held[0] == conv:
                block.append(held[1:])
                held = next(rows, None)
                if len(block) == BLOCK:
                    yield block
                    block = []
            if block:
                yield block

        out: list[tuple] = []
        while held is not None:
            conv, place = held[0], 0
            for step, (edit, role) in enumerate(cheapest_edits(blocks()), 1):
                place += edit != "I"
                out.append((conv, step, edit, None if edit == "I" else place, role))
                if len(out) == 10_000:
                    yield _batch(out)
                    out = []
        yield _batch(out)

    initials = inspected.select("conv_id", _initial("role").alias("initial"), "fault", "place")
    edits = initials.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place").mapInArrow(
        decide, "edited long, step long, edit string, edited_place long, given string"
    )
    same = F.col("edited").eqNullSafe(F.col("conv_id")) & (F.col("edited_place") == F.col("place"))
    name = F.when(F.col("given") == "u", "user").when(F.col("given") == "a", "assistant")
    return edits.join(inspected, same, "left").select(
        F.col("edited").alias("conv_id"),
        "step",
        "edit",
        "place",
        "fault",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(name).alias("role"),
        F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("text")).alias("text"),
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"edited": pa.int64(), "step": pa.int64(), "edit": pa.string(), "edited_place": pa.int64(), "given": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], [*kinds])


def _digests(edits: DataFrame) -> DataFrame:
    """(edited, cost, audit, repaired_sha256) of each conversation, read edit by edit."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = audit = None
        cost, sha, out = 0, hashlib.sha256(), []
        for batch in batches:
            for own, edit, fault, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "fault", "role", "text"))):
                if audit is None or own != conv:
                    if audit is not None:
                        out.append((conv, cost, "".join(audit), sha.hexdigest()))
                    conv, audit, cost, sha, first = own, [], 0, hashlib.sha256(), True
                audit.append(edit)
                cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (edit != "D" and fault == "truncated") * TRUNCATED
                if edit != "D":
                    sha.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                    first = False
            yield to_batch(out)
            out = []
        yield to_batch([(conv, cost, "".join(audit), sha.hexdigest())] if audit is not None else [])

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"edited": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], [*kinds])

    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(
        digest, "edited long, cost long, audit string, repaired_sha256 string"
    )


def report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each conv_id in ``ids`` (which may repeat): its faults, and cost, edits and digest of its repair.

    gaps counts turn numbers missing between the first and the last.  repaired_sha256 is
    that of the repaired turns as ``role:text`` lines.  Conversations without rows in
    ``turns`` get zeros, no edits and the digest of nothing.
    """
    inspected = inspect(turns)
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    turn_numbers = F.count(F.when(F.col("new_turn"), 1))
    known = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("place")) == 1
    faults = (
        inspected.select("conv_id", "turn", "fault", "illegal", (known & F.col("turn").isNotNull()).alias("new_turn"))
        .groupBy(F.col("conv_id").alias("found"))
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - turn_numbers, F.lit(0)).alias("gaps"),
            *map(count, ("blank", "duplicate", "truncated")),
            F.count(F.when(F.col("illegal"), 1)).alias("illegal"),
        )
    )
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        ids.select("conv_id")
        .distinct()
        .join(faults, F.col("conv_id").eqNullSafe(F.col("found")), "left")
        .join(_digests(repair(inspected)), F.col("conv_id").eqNullSafe(F.col("edited")), "left")
        .select(
            "conv_id",
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
