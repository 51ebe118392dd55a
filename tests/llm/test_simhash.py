import random

import numpy as np
import pytest
import xxhash

from growthlens.llm.components import components
from growthlens.llm.simhash import GrayIndex, fingerprint_of, near_duplicates, one_per_group

from tests.llm.rows import by_id, documents, prose


def smallest_reachable(nodes, linked):
    """Component of each node by plain search."""
    found = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += [n for n in nodes if linked(node, n)]
    return found


def brute_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    base = prose(1, 900)
    texts = {10: None, 11: "", 12: " \n\t", 13: "One two", 14: "one  TWO", 15: "É one\xa0two three four", 3: base}
    for n in range(40):  # near copies: one word changed in each
        words = base.split()
        words[20 * n] = f"new{n}"
        texts[100 + n] = " ".join(words)
    texts |= {200 + n: prose(n + 5, 50) for n in range(30)} | {300: prose(2, 40_000), 301: prose(2, 40_000)}
    prints = {k: brute_fingerprint(t) for k, t in texts.items()}
    expected = smallest_reachable(texts, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    docs = documents(spark, [*texts.items(), (3, base), (None, "one two")])
    for limit in (20_000, 3):  # the second deals large groups once more
        rows = near_duplicates(docs, group_rows=limit).collect()
        assert len(rows) == len(texts) + 2
        for row in rows:
            if row["doc_id"] is None:
                assert row["component_id"] == 13
            else:
                assert row["fingerprint"] % 2**64 == prints[row["doc_id"]]
                assert row["component_id"] == expected[row["doc_id"]]
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, *expected.values()}


def test_index_finds_all_near_fingerprints():
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(40)}
    ordered = sorted(values, key=lambda v: [v := v ^ (v >> s) for s in (1, 2, 4, 8, 16, 32)][-1])
    array = np.array(ordered, "u8")
    query, place = GrayIndex(array).search(array, 2)
    expected = {(a, b) for a, x in enumerate(ordered) for b, y in enumerate(ordered) if (x ^ y).bit_count() <= 2}
    assert set(zip(query.tolist(), place.tolist())) == expected


def test_components(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += [(n, n + 1) for n in range(1000, 1060)] + [(5000, n) for n in range(4000, 4100)] + [(7, 7), (None, 8)]
    near = {}
    for a, b in edges:
        if a is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = smallest_reachable(near, lambda a, b: b in near[a])
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)


def test_limits_and_empty_table(spark):
    docs = documents(spark, [(1, "x")])
    assert near_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(docs, max_bits=3)
    assert fingerprint_of(b"") == 0
    assert by_id(near_duplicates(docs))[1]["component_id"] == 1
