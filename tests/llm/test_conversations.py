import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from growthlens.llm import conversations
from growthlens.llm.conversations import COMPLETE, least_edits, repair_conversations, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def every_way(turns, inserts):
    """Cost and audit of the cheapest repair among all, with up to ``inserts`` turns put in anywhere."""
    best = None
    for number in range(inserts + 1):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), number):
            steps = []
            for at in range(len(turns) + 1):
                steps += [[("I", "u", 3), ("I", "a", 3)]] * places.count(at)
                if at < len(turns):
                    turn, extra = turns[at], 3 * turns[at].isupper()
                    keep = [] if turn == "-" else [("K", turn.lower(), extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
                    steps.append([("D", "", 4), *keep])
            for way in itertools.product(*steps):
                if SOUND.fullmatch("".join(role for _, role, _ in way)):
                    found = sum(cost for *_, cost in way), "".join(letter for letter, *_ in way)
                    best = min(best or found, found)
    return best


@pytest.mark.parametrize("size", range(5))
def test_search_equals_trying_every_way(size):
    turns = list(itertools.product("suaxUA-", repeat=size))
    for own in turns if size < 3 else random.Random(size).sample(turns, 60):
        assert least_edits("".join(own), 0, COMPLETE) == every_way("".join(own), 3 if size < 4 else 2)


def by_table(rows):
    """The same repair by filling a table row by row, for one whole conversation."""
    rows = [(turn, role or "", text or "") for turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    seen, faults, codes = set(), [], []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", [])}

    def put_in(best):
        for _ in range(2):
            for last, (cost, audit, out) in list(best.items()):
                new = "a" if last == "u" else "u"
                way = (cost + 3, audit + "I", [*out, ("user" if new == "u" else "assistant", "")])
                best[new] = min(best.get(new, way), way, key=lambda w: w[:2])

    for (_, role, text), fault in zip(rows, faults):
        put_in(best)
        found = {}
        for last, (cost, audit, out) in best.items():
            ways = [(last, (cost + 4, audit + "D", out))]
            if fault in ("", "truncated"):
                extra = 3 * (fault == "truncated")
                if role and role[0] in after[last]:
                    ways.append((role[0], (cost + extra, audit + "K", [*out, (role, text)])))
                new = "assistant" if last == "u" else "user"
                ways.append((new[0], (cost + 3 + extra, audit + "R", [*out, (new, text)])))
            for new, way in ways:
                found[new] = min(found.get(new, way), way, key=lambda w: w[:2])
        best = found
    put_in(best)
    cost, audit, out = min((best[s] for s in ("", "a") if s in best), key=lambda w: w[:2])
    turns = [t for t, *_ in rows if t is not None]
    initials = [role[:1] for _, role, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    ), out


def made_up_conversations():
    """Conversations invented for this test, with every kind of fault."""
    rng = random.Random(4)
    rows = []
    for conv in [*range(60), None]:
        for turn in range(700 if conv == 7 else rng.randrange(1, 12)):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ("assistant" if turn % 2 else "user")
            role = "system" if turn == 0 and rng.random() < 0.4 else rng.choice([None, "", "tool", role]) if rng.random() < 0.1 else role
            text = rng.choice([None, "", " \n", "no end", "Same.", "Same."]) if rng.random() < 0.3 else f"Text {rng.random()}!\t"
            number = None if turn == 0 and rng.random() < 0.3 else turn + (turn > 4)
            rows += [(conv, number, role, text)] * rng.choice([1, 1, 1, 1, 2])
    return rows


def test_repairs_equal_filling_a_table(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PART_TURNS", 5)
    rows = made_up_conversations()
    groups = defaultdict(list)
    for conv, *turn in rows:
        groups[conv].append(turn)
    schema = "conv_id long, turn long, role string, text string, place string, copy int"
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], schema).repartition(5)
    more = spark.createDataFrame([(5,), (1000,)], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in repair_conversations(turns, more).collect()}
    assert found.pop(1000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    expected = {conv: by_table(own) for conv, own in groups.items()}
    assert found == {conv: report for conv, (report, _) in expected.items()}

    repaired = defaultdict(list)
    for r in sorted(repaired_turns(turns).collect(), key=lambda r: r["place"]):
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    assert repaired == {conv: out for conv, (_, out) in expected.items() if out}


def test_empty_table(spark):
    turns = spark.createDataFrame([("a", 1, "user", "x")], "conv_id string, turn int, role string, text string").limit(0)
    assert repair_conversations(turns).count() == repaired_turns(turns).count() == 0
