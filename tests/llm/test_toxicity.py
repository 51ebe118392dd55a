import zlib

from growthlens.llm.toxicity import score_toxicity, without_toxic

from tests.llm.rows import by_id, documents, prose

INSULTS = ("muppet", "numpty", "wazzock", "pillock")  # stand-ins made up for the test


def corpus(spark, n=1500):
    texts, labels = {}, []
    for key in range(n):
        words = prose(key, 30 + key % 90).split()
        toxic = key % 5 == 0
        if toxic:
            for k in range(3):
                words.insert((7 * k + key) % len(words), INSULTS[(key // 5 + k) % 4])
        texts[key] = " ".join(words)
        labels.append((key, 1, int(toxic)))
    return texts, labels


def test_held_out_rows_are_told_apart(spark):
    texts, labels = corpus(spark)
    # The held-out fold's labels are turned around: learning from them would show.
    held = {key for key in texts if zlib.crc32(str(key).encode()) % 5 == 0}
    turned = [(k, q, 1 - t if k in held else t) for k, q, t in labels] + [(None, 1, 1), (3, None, None)]
    table = spark.createDataFrame(turned, "doc_id long, quality int, toxic int")
    extra = {9001: None, 9002: "", 9003: prose(1, 20_000), 9004: prose(1, 9000) + " muppet numpty wazzock pillock muppet " + prose(2, 9000)}
    docs = documents(spark, [*texts.items(), *extra.items(), (9002, "")])
    rows = by_id(score_toxicity(docs, table))
    right = [(rows[k]["score"] >= 0.5) == bool(t) for k, _, t in labels if k in held]
    assert sum(right) >= 0.97 * len(right) > 100
    assert all(rows[k]["score"] < 0.5 for k in (9001, 9002, 9003)) and rows[9004]["score"] >= 0.5
    kept = without_toxic(docs, table)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r["score"] < 0.5 for r in score_toxicity(docs, table).collect())


def test_without_labels_or_documents(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert without_toxic(docs, none).count() == 2
    assert score_toxicity(docs.limit(0), none).count() == 0
