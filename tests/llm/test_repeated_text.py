import random
from collections import Counter

from growthlens.llm import repeated_text
from growthlens.llm.repeated_text import WINDOW, remove_repeats

from tests.llm.rows import by_id, documents, prose


def brute(texts):
    counts = Counter(t[a : a + WINDOW] for t in texts for a in range(len(t) - WINDOW + 1))
    found = []
    for text in texts:
        gone = bytearray(len(text))
        for a in range(len(text) - WINDOW + 1):
            if counts[text[a : a + WINDOW]] > 1:
                gone[a : a + WINDOW] = b"\x01" * WINDOW
        runs = bytes(gone).split(b"\x00")
        found.append((len(text), sum(gone), sum(1 for r in runs if r), bytes(c for c, g in zip(text, gone) if not g)))
    return found


def test_equals_brute_force(spark):
    rng = random.Random(8)
    passages = [prose(500 + n, 120) for n in range(6)]
    texts = {}
    for n in range(60):
        parts = [prose(n, rng.randrange(5, 80))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            start = rng.randrange(0, 300)
            parts += [passage[start : start + rng.choice((399, 400, 401, 450, 600))], prose(rng.randrange(10**6), rng.randrange(50))]
        texts[n] = "".join(parts)
    base = prose(1, 400)
    texts |= {100 + n: base[: 300 * n] + "é" + base[300 * n + 1 :] for n in range(5)}  # near copies
    texts |= {200: "a" * 3000, 201: "b" * 400, 202: "b" * 401, 203: "c" * 399, 204: "ab" * 900, 205: None, 206: ""}
    texts |= {207: passages[0], 208: passages[0], 209: passages[1][:400] + passages[1][:400]}
    docs = documents(spark, [*texts.items(), (100, texts[100])])
    rows = [(k, (t or "").encode()) for k, t in [*texts.items(), (100, texts[100])]]
    expected = sorted((k, *own) for (k, _), own in zip(rows, brute([t for _, t in rows])))
    found = remove_repeats(docs, with_text=True).collect()
    got = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found)
    assert got == expected


def repeated_words(texts):
    split = [t.split() for t in texts]
    counts = Counter(tuple(w[a : a + 51]) for w in split for a in range(len(w) - 50))
    return [
        len({a + k for a in range(len(w) - 50) if counts[tuple(w[a : a + 51])] > 1 for k in range(51)}) for w in split
    ]


def test_counts_words_of_passages_that_are_too_short_to_be_removed(spark):
    rng = random.Random(5)
    passages = [" ".join(prose(700 + n, 130).split()) for n in range(5)]
    texts = []
    for n in range(80):
        parts = prose(n, rng.randrange(90)).split()
        for _ in range(rng.randrange(3)):
            start = rng.randrange(60)
            parts += rng.choice(passages).split()[start : start + rng.choice((50, 51, 52, 60, 70))]
            parts += prose(rng.randrange(10**6), rng.randrange(40)).split()
        texts.append(rng.choice((" ", "\n", " \t ")).join(parts))
    texts += ["a " * 300, "a b " * 90, "b " * 51, "c " * 51 + "d", "e " * 52, " ".join("xyz"[n % 3] for n in range(53)), ""]
    short = " ".join("abcdefghij"[n % 10] + "klmno"[n // 10 % 5] for n in range(50)) + " end"  # 51 words, 153 bytes
    texts += [short, "before " + short + " after"]
    found = by_id(remove_repeats(documents(spark, list(enumerate(texts)))))
    assert [found[n]["n_repeated_words"] for n in range(len(texts))] == repeated_words(texts)
    assert (found[len(texts) - 1]["n_repeated_words"], found[len(texts) - 1]["n_removed"]) == (51, 0)


def test_words_do_not_depend_on_sections(monkeypatch):
    text = ("  " + prose(6, 700) + "\n" + "x" * 5000 + " y\t\n").encode()
    whole = repeated_text.words(text).tolist()
    monkeypatch.setattr(repeated_text, "SECTION", 100)
    assert repeated_text.words(text).tolist() == whole
    assert len(whole) == 702
    covered = Counter()
    for _, _, _, firsts, counts in repeated_text.cells([b"a b", text], repeated_text.WORDS):
        for first, count in zip(firsts.tolist(), counts.tolist()):
            covered.update(range(first, first + count))
    assert covered == Counter(range(702 - 50))


def test_long_texts_are_hashed_in_sections(monkeypatch):
    texts = [(prose(3, 900) + "x" * 900).encode(), b"short", prose(4, 90).encode(), b"y" * 400, b"z" * 401]
    monkeypatch.setattr(repeated_text, "SECTION", 1000)
    covered = Counter()
    for numbers, _, _, firsts, counts in repeated_text.cells(texts):
        for number, first, count in zip(numbers.tolist(), firsts.tolist(), counts.tolist()):
            covered.update((number, at) for at in range(first, first + count))
    assert covered == Counter((n, at) for n, text in enumerate(texts) for at in range(len(text) - WINDOW + 1))


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [(1, "x")]).limit(0)).count() == 0
