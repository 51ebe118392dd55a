import random
import re
from collections import Counter, defaultdict

import pytest

from growthlens.llm.collocations import collocations


def brute(rows, top, min_count):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[n : n + size]) for n in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in phrases.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def made_up_texts(seed):
    """Made-up prose with set phrases, copies and odd characters."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(40)] + ["É", "é", "A", "a b", "日本", "x\x00y", "'"]
    phrases = ["New York City", "new york", "of the", "machine learning model", "a a a a", "San  Francisco", "é É"]
    rows = []
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(60)):
            parts.append(rng.choice(phrases) if rng.random() < 0.3 else words[min(int(rng.expovariate(0.1)), len(words) - 1)])
            parts.append(rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", ";"]))
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(parts)))
    rows += [rows[0]] * 12 + [("de", None), ("de", ""), (None, None), ("und", "one two " * 15)]
    return rows


@pytest.mark.parametrize(("top", "probe"), [(2000, None), (20, 5), (7, 60), (30, 30)])
def test_equals_brute_force(spark, top, probe):
    rows = made_up_texts(top)
    docs = spark.createDataFrame([(n, lang, text, 1, "x") for n, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, w1 int, n string")
    found = collocations(docs.repartition(4), top, 5, probe)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute(rows, top, 5)


def test_empty_table(spark):
    docs = spark.createDataFrame([("en", "a b")], "lang string, text string").limit(0)
    assert collocations(docs).count() == 0
