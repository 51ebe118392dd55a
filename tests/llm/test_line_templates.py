import random
from collections import defaultdict

import pytest

from growthlens.llm.line_templates import MIN_FIXED, VARIABLE, parsed, without_boilerplate

from tests.llm.rows import by_id, documents, prose


def test_recurring_templates_are_dropped_after_their_first_document(spark):
    licence = "Copyright {} The Authors. All rights reserved under the terms of licence number {} worldwide"
    texts = {}
    for n in range(40):
        lines = [prose(n, 30), licence.format(1990 + n, 7 * n), prose(1000 + n, 30)]
        if n >= 5:
            lines.append("Share this")
        texts[n] = "\n".join(lines)
    texts |= {100 + n: "Copyright 2001 The Authors " + prose(n, 9) for n in range(12)}  # same beginning, other text
    texts |= {200 + n: prose(77, 40) + "\n" + prose(78, 40) for n in range(15)}  # whole copies
    texts |= {300: None, 301: "", 302: "\n\n" + prose(5, 10) + "\n", 303: prose(9, 50_000)}
    docs = documents(spark, [*texts.items(), (None, licence)])
    found = without_boilerplate(docs, dropped="gone")
    rows = by_id(found)
    assert found.columns == [*docs.columns, "gone"] and found.count() == len(texts) + 1
    for n in range(40):
        gone = ([1] if n else []) + ([3] if n > 5 else [])
        assert rows[n]["gone"] == gone
        kept = [line for k, line in enumerate(texts[n].split("\n")) if k not in gone]
        assert rows[n]["text"] == "\n".join(kept) and rows[n]["n_chars"] == len(rows[n]["text"])
    for n, text in texts.items():
        if 200 < n < 300:
            assert rows[n]["text"] == "" and rows[n]["gone"] == [0, 1]
        elif n >= 100:
            assert rows[n]["text"] == text and rows[n]["gone"] == []
    assert without_boilerplate(docs, min_documents=60).exceptAll(docs).count() == 0
    assert without_boilerplate(docs.limit(0)).count() == 0


def test_tree():
    assert parsed(b"  ") is None
    assert parsed(b"Page 12 of 90")[0] == parsed(b"Page 3 of 7")[0] != parsed(b"Page 3 of")[0]
    assert len(parsed(b"a b c d")[1]) == 2 and len(parsed(b"x " * 100)[1]) == 8


def brute(rows, least):
    """What is left of each (doc_id, text), by comparing every line with all others of its leaf."""
    documents = sorted(set(rows))
    leaves = defaultdict(list)
    for number, (key, text) in enumerate(documents):
        for line, own in enumerate(text.split("\n")):
            if found := parsed(own.encode()):
                leaves[found[0]].append((key, line, number, found[1]))
    gone = set()
    for lines in leaves.values():
        templates = defaultdict(list)
        for key, line, number, fields in lines:
            fixed = [
                (place, value)
                for place, value in enumerate(fields)
                if value != VARIABLE and len({n for _, _, n, own in lines if len(own) > place and own[place] == value}) >= least
            ]
            if len(fixed) >= MIN_FIXED * len(fields):
                templates[tuple(fixed)].append((key, line, number))
        for own in templates.values():
            if len({number for *_, number in own}) >= least:
                gone |= {(number, line) for _, line, number in own} - {(own[0][2], own[0][1]) for own in [sorted(own)]}
    left = {}
    for number, (key, text) in enumerate(documents):
        left[key, text] = "\n".join(own for line, own in enumerate(text.split("\n")) if (number, line) not in gone)
    return sorted((key, left[key, text]) for key, text in rows)


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    menus = ["Home", "Share this page", "Posted by {} on day {}", "All rights reserved {} by the {} company of the town", "  "]
    rows = []
    for n in range(60):
        own = [rng.choice(menus).format(rng.randrange(1000), prose(rng.randrange(9), 1)) for _ in range(rng.randrange(6))]
        if n % 5:
            own.insert(rng.randrange(len(own) + 1), prose(n, rng.randrange(1, 20)))
        rows.append((n, "\n".join(own)))
    rows += [rows[3]] * 3 + [rows[10]] * 12  # repeated rows
    rows += [(7, "Home\nanother text under the same id\nShare this page"), (8, "\n".join(menus[:2] * 3))]
    found = without_boilerplate(documents(spark, rows), min_documents=5).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == brute(rows, 5)
