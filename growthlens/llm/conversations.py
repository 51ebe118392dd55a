"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in pairs.  Turns are kept, given the other role, deleted, or put
in.  Each edit has a cost, and the cheapest way is a shortest path through a
lattice: a node is a place between two turns and the role that was seen last.
Two searches, from the start and from the end, each with its own heap, meet in
the middle.  They go on until every crossing of the least cost is found, and the
audit that comes first in ASCII order is taken.

Conversations can have any length.  They are cut into short parts, and a part is
solved for every role that may come before and after it, so the parts of one long
conversation are solved by many tasks.  Joining them takes one pass, which holds
a few parts at a time.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.arrow import slices
from growthlens.llm.storage import shuffled

RECAST, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
PART_TURNS = 64
PART_CHARACTERS = 1 << 20

#: States are the roles seen last: 0 none, 1 system, 2 user, 3 assistant.  Each lists the roles that may follow.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that a turn is given, or put in with, after each state.
WANTED = ("user", "user", "assistant", "user")
COMPLETE = (0, 3)
_END = -1  # the exit of a conversation's last part
_SPACE = " \t\n\x0b\x0c\r"

Path = tuple[int, str]  # cost and audit


def _edits(turn: str | None, state: int) -> Iterator[tuple[int, str, int, int]]:
    """(cost, letter, turns used, next state) of everything that can be done before or with a turn."""
    wanted = WANTED[state][0]
    yield INSERT, "I", 0, FOLLOWS[state][wanted]
    if turn:
        yield DELETE, "D", 1, state
    if turn and turn != "-":
        extra, initial = TRUNCATED * turn.isupper(), turn.lower()
        if initial in FOLLOWS[state]:
            yield extra, "K", 1, FOLLOWS[state][initial]
        if initial != wanted:
            yield RECAST + extra, "R", 1, FOLLOWS[state][wanted]


@lru_cache(maxsize=100_000)
def least_edits(turns: str, entry: int, exits: tuple[int, ...]) -> Path | None:
    """Cost and audit of the cheapest way from a state before ``turns`` to one of the states after them.

    Each turn is the initial of its role (x for others), in upper case if it is
    truncated, or ``-`` if it has to go.  Of equally cheap audits the least is
    taken; None means that there is no way.
    """
    ahead: dict[tuple[int, int], Path] = {(0, entry): (0, "")}
    back: dict[tuple[int, int], Path] = {(len(turns), state): (0, "") for state in exits}
    # Keeping a turn may cost nothing, so nodes of one cost are taken in the order of the turns.
    fronts = [(0, 0, entry)], [(0, -len(turns), state) for state in exits]
    best = float("inf")

    def reach(labels: dict, others: dict, node: tuple[int, int], path: Path, front: list, order: int) -> None:
        nonlocal best
        if node not in labels or path < labels[node]:
            if node not in labels or path[0] < labels[node][0]:
                heapq.heappush(front, (path[0], order, node[1]))
            labels[node] = path
            if node in others:
                best = min(best, path[0] + others[node][0])

    for node in ahead.keys() & back.keys():
        best = 0
    while fronts[0] and fronts[1] and fronts[0][0][0] + fronts[1][0][0] <= best:
        if fronts[0][0][0] <= fronts[1][0][0]:
            cost, at, state = heapq.heappop(fronts[0])
            audit = ahead[at, state][1]
            for more, letter, used, after in _edits(turns[at : at + 1], state):
                reach(ahead, back, (at + used, after), (cost + more, audit + letter), fronts[0], at + used)
        else:
            cost, order, after = heapq.heappop(fronts[1])
            at = -order
            audit = back[at, after][1]
            for used in (0, 1) if at else (0,):
                for state in range(len(FOLLOWS)):
                    for more, letter, taken, found in _edits(turns[at - used : at] if used else None, state):
                        if taken == used and found == after:
                            reach(back, ahead, (at - used, state), (cost + more, letter + audit), fronts[1], used - at)
    ways = [(ahead[node][0] + back[node][0], ahead[node][1] + back[node][1]) for node in ahead.keys() & back.keys()]
    return min(ways, default=None)


def edited(roles: list[str], texts: list[str], entry: int, audit: str) -> Iterator[tuple[str, str, str]]:
    """(role, text, edit) of the turns that an audit leaves."""
    state, at = entry, 0
    for letter in audit:
        role, text = WANTED[state], ""
        if letter != "I":
            text = texts[at]
            role = roles[at] if letter == "K" else role
            at += 1
        if letter != "D":
            state = FOLLOWS[state][role[0]]
            yield role, text, letter


class Part(NamedTuple):
    """Some turns of a conversation in a row, their faults, and the cheapest way from each state to each."""

    conv_id: object
    place: int
    roles: list[str]
    texts: list[str]
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    paths: list[dict]


_PARTS = (
    "place long, roles array<string>, texts array<string>, blank long, duplicate long, truncated long, illegal long, "
    "paths array<struct<entry int, exit int, cost long, audit string>>"
)


def _illegal(before: str, after: str) -> bool:
    return before[:1] + after[:1] not in ("su", "ua", "au")


def _parts(turns: DataFrame) -> DataFrame:
    """The conversations in parts, in the order of their turns."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("same", F.xxhash64("role", "text"))
    least = F.coalesce("turn", F.lit(-(2**63)))
    copies = rows.groupBy(F.col("conv_id").alias("copy_id"), F.col("same").alias("copy")).agg(
        F.min(least).alias("first"), F.count("*").alias("n")
    )
    copied = F.col("conv_id").eqNullSafe(F.col("copy_id")) & (F.col("same") == F.col("copy"))
    marked = rows.join(shuffled(copies.filter("n > 1").drop("n")), copied, "left").select(
        "conv_id", "turn", "same", "role", "text", (least > F.col("first")).alias("later"), F.col("first").isNotNull().alias("copied")
    )
    ordered = marked.repartitionByRange("conv_id", "turn", "same").sortWithinPartitions("conv_id", "turn", "same")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        held: list[tuple[str, str, str]] = []  # fault, role and text of the part's turns
        begun = False  # whether the part's first turn is known to begin its conversation
        characters, last = 0, None

        def solved(ended: bool) -> pa.RecordBatch:
            nonlocal place, held, characters
            faults, roles, texts = map(list, zip(*held))
            codes = "".join("-" if f in "bd" else (r[:1] if r[:1] in ("s", "u", "a") else "x") for f, r in zip(faults, roles))
            codes = "".join(c.upper() if f == "t" else c for c, f in zip(codes, faults))
            paths = []
            for entry in (0,) if begun else range(len(FOLLOWS)):
                for end in (_END,) if ended else range(len(FOLLOWS)):
                    if found := least_edits(codes, entry, COMPLETE if ended else (end,)):
                        paths.append({"entry": entry, "exit": end, "cost": found[0], "audit": found[1]})
            illegal = sum(map(_illegal, roles, roles[1:]))
            part = Part(last[0], place, roles, texts, *map(faults.count, "bdt"), illegal, paths)
            place, held, characters = place + 1, [], 0
            return pa.RecordBatch.from_pylist([part._asdict()], schema)

        schema = None
        for batch in slices(batches):
            schema = schema or _part_schema(batch.schema.field("conv_id").type)
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                conv_id, turn, same, role, text, later, copied = row
                if last and last[0] != conv_id:
                    yield solved(ended=True)
                    begun = True
                elif len(held) == PART_TURNS or characters > PART_CHARACTERS:
                    yield solved(ended=False)
                    begun = False
                words = text.strip(_SPACE)
                again = later or (copied and last == (conv_id, turn, same))
                held.append(("b" if not words else "d" if again else "t" if words[-1] not in ".!?" else "k", role, text))
                characters += len(text)
                last = (conv_id, turn, same)
        if held:
            yield solved(ended=False)

    return ordered.mapInArrow(cut, f"conv_id {kind}, {_PARTS}")


def _part_schema(key: pa.DataType) -> pa.Schema:
    path = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    texts, counts = pa.list_(pa.string()), ("blank", "duplicate", "truncated", "illegal")
    return pa.schema(
        [("conv_id", key), ("place", pa.int64()), ("roles", texts), ("texts", texts)]
        + [(name, pa.int64()) for name in counts]
        + [("paths", pa.list_(path))]
    )


class Repair:
    """Joins the parts of one conversation; ``add`` and ``end`` return the turns that no later part can change."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self._ways: dict[int, tuple[int, list[tuple[int, str]]]] = {0: (0, [])}  # by state: cost, and entry and audit of each open part
        self._open: list[Part] = []
        self._role: str | None = None

    def add(self, part: Part) -> Iterator[tuple[str, str, str]]:
        self.blank += part.blank
        self.duplicate += part.duplicate
        self.truncated += part.truncated
        self.illegal += part.illegal + (self._role is not None and _illegal(self._role, part.roles[0]))
        self._role = part.roles[-1]
        self._open.append(part)
        ways: dict[int, tuple[int, str, list[tuple[int, str]]]] = {}
        for path in part.paths:
            if path["entry"] in self._ways:
                cost, steps = self._ways[path["entry"]]
                steps = [*steps, (path["entry"], path["audit"])]
                way = (cost + path["cost"], "".join(audit for _, audit in steps), steps)
                ways[path["exit"]] = min(way, ways.get(path["exit"], way))
        self._ways = {state: (cost, steps) for state, (cost, _, steps) in ways.items()}
        while self._open and len({steps[0] for _, steps in self._ways.values()}) == 1:
            yield from self._settled()

    def end(self) -> Iterator[tuple[str, str, str]]:
        ends = [(cost, "".join(a for _, a in steps), steps) for s, (cost, steps) in self._ways.items() if s in (_END, *COMPLETE)]
        self.cost, _, steps = min(ends)
        self._ways = {_END: (self.cost, steps)}
        while self._open:
            yield from self._settled()

    def _settled(self) -> Iterator[tuple[str, str, str]]:
        part = self._open.pop(0)
        entry, audit = [steps.pop(0) for _, steps in self._ways.values()][0]
        self.audit.append(audit)
        yield from edited(part.roles, part.texts, entry, audit)


def _joined(parts: DataFrame, schema: str, turns: bool) -> DataFrame:
    """One row for each repaired conversation, or for each of its turns."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split(" ")[0] for field in schema.split(", ")]
        kinds = None
        rows: list[tuple] = []
        key, repair, digest, place = None, None, hashlib.sha256(), 0

        def take(found: Iterator[tuple[str, str, str]]) -> None:
            nonlocal place
            for role, text, edit in found:
                if turns:
                    rows.append((key, place, role, text, edit))
                else:
                    digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
                place += 1

        def finish() -> None:
            take(repair.end())
            if not turns:
                counts = (repair.blank, repair.duplicate, repair.truncated, repair.illegal, repair.cost)
                rows.append((key, *counts, "".join(repair.audit), digest.hexdigest()))

        def flushed() -> pa.RecordBatch:
            nonlocal rows
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
            rows = []
            return batch

        for batch in slices(batches, 16):
            kinds = kinds or [batch.schema.field(0).type, *(pa.int64() if " long" in f else pa.string() for f in schema.split(", ")[1:])]
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                part = Part(*values)
                if repair is None or part.conv_id != key:
                    if repair:
                        finish()
                    key, repair, digest, place = part.conv_id, Repair(), hashlib.sha256(), 0
                take(repair.add(part))
            if len(rows) > 1000:
                yield flushed()
        if repair:
            finish()
        if rows:
            yield flushed()

    kind = parts.schema["conv_id"].dataType.simpleString()
    together = parts.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return together.mapInArrow(join, schema.replace("conv_id", f"conv_id {kind}", 1))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, place (from 0), role, text and edit (K kept, R recast, I put in).

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns
    are taken in order, those without a number first, and turns with one number
    in a fixed order.  A null role or text is empty, and a null conv_id is an id
    like any other.  Blank and repeated turns are always deleted.
    """
    return _joined(_parts(turns), "conv_id, place long, role string, text string, edit string", turns=True)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and repair of every conversation, with the rules of ``repaired_turns``.

    Returns conv_id; gaps, the turn numbers missing between the first and the
    last; the blank, duplicate and truncated turns, each counted by its first
    fault; illegal, the neighbours whose roles may not follow each other; the
    cost and the audit of the repair; and the digest of the repaired
    ``role:text`` lines.  ``conversations`` lists further ids, which have no turns.
    """
    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    if conversations is not None:
        listed = conversations.select("conv_id", F.lit(0).cast("long").alias("gaps"))
        numbers = numbers.union(listed).groupBy("conv_id").agg(F.max("gaps").alias("gaps"))
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    schema = "conv_id, " + ", ".join(f"{name} long" for name in counts) + ", audit string, repaired_sha256 string"
    repaired = _joined(_parts(turns), schema, turns=False).withColumnRenamed("conv_id", "repaired_id")
    nothing = {**dict.fromkeys(counts, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return numbers.join(shuffled(repaired), F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        "conv_id", "gaps", *(F.coalesce(name, F.lit(empty)).alias(name) for name, empty in nothing.items())
    )
