"""Small tables that the tests of this folder build for themselves."""

from __future__ import annotations

import random

_LETTERS = str.maketrans("0123456789", "aeioubdfgk")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    """A documents table from (doc_id, text) pairs; extra columns carry names that operators use inside."""
    rows = [(i, t, "en", "s", len(t) if t is not None else None, i, "x") for i, t in texts]
    return spark.createDataFrame(rows, DOCS + ", fingerprint long, score string").repartition(3)


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Made-up prose of random words."""
    rng = random.Random(seed)
    return " ".join("w" + str(rng.randrange(vocabulary)).translate(_LETTERS) for _ in range(words))


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}
