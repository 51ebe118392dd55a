import hashlib
import re

from growthlens.llm.decontamination import PassageFinder, benchmark_hits, judged, without_contaminated, words_of

from tests.llm.rows import by_id, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for window in [w[a : a + 13] for a in range(max(1, len(w) - 12))] if w else []:
            for at in range(len(doc) - len(window) + 1):
                if doc[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


ITEMS = [(2, prose(50, 30)), (10, prose(51, 13)), (3, "Élan vital, 42"), (4, None), (5, "..."), (None, "lost"), (6, "wa wa")]
TEXTS = {
    1: prose(1, 40) + " " + prose(50, 30).upper().replace(" ", ", ") + " " + prose(2, 60),
    2: prose(50, 12) + " " + prose(3, 20),
    3: "Élan -- VITAL 42 " + prose(51, 13),
    4: None,
    5: "",
    6: prose(4, 30_000) + " " + prose(51, 13),
    7: "wa wa wa élan vital\xa042",
    8: " ".join([prose(51, 13)] * 3),
}


def test_equals_brute_force(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = by_id(judged(documents(spark, TEXTS.items()), benchmark))
    for key, text in TEXTS.items():
        row = rows[key]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"]) == brute(text, ITEMS), key
        assert row["contaminated"] == (row["n_hit"] > 0 and 20 * row["n_hit"] >= row["n_words"])
        assert sum(len(words(text[a:b])) for a, b in row["hit_spans"]) == row["n_hit"]
    assert not rows[6]["contaminated"] and rows[6]["n_hit"] == 13


def test_a_benchmark_in_shares_gives_the_same(spark):
    benchmark, docs = spark.createDataFrame(ITEMS, "item_id long, text string"), documents(spark, TEXTS.items())
    whole, parts = benchmark_hits(docs, benchmark), benchmark_hits(docs, benchmark, automaton_bytes=60)
    assert by_id(whole) == by_id(parts)


def test_filter_keeps_clean_documents_as_they_are(spark):
    benchmark, docs = spark.createDataFrame(ITEMS, "item_id long, text string"), documents(spark, TEXTS.items())
    kept = without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {2, 4, 5, 6}
    assert without_contaminated(docs, benchmark.limit(0)).count() == len(TEXTS)
    assert without_contaminated(docs.limit(0), benchmark).count() == 0


def test_memory_of_the_automaton_is_bounded_by_its_text():
    items = [(n, prose(n, 200, 50_000).encode()) for n in range(50)]
    finder = PassageFinder(items)
    assert finder.find(words_of(items[7][1]))[1] == {7}
    assert finder._automaton.get_stats()["total_size"] < 200 * sum(len(text) for _, text in items)
