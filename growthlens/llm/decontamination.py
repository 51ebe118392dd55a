"""Find benchmark passages in documents with one Aho-Corasick automaton over all of the benchmark's texts.

Texts are compared by their words: ASCII letters lower-cased, everything else
in ASCII but digits a separator.  The automaton holds every window of 13
consecutive words of every item and reads each document once, whatever the
number of items.  Matches are mapped back to the words, and to the characters
of the original text where spans are asked for.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.arrow import slices, utf8
from growthlens.llm.storage import read_table, shuffled, stored

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in so many is part of a benchmark passage.
WORDS_PER_HIT = 20
#: Text of the benchmark that one automaton may hold; a larger benchmark takes one pass over the corpus for each share.
#: An automaton takes up to 300 times its text in the memory of each Python worker, so 600 MB.
AUTOMATON_BYTES = 2_000_000

_WORD_BYTES = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_NORMAL = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _WORD_BYTES else 0x20 for b in range(256))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(_NORMAL).split()


class PassageFinder:
    """The automaton over the windows of benchmark items, given as (item number, UTF-8 text).

    It reads two symbols for each word, whatever the word's length: a high and a
    low digit of its number, from alphabets of their own.  So it has two nodes for
    each word of each window at most, and no node has many children.
    """

    def __init__(self, items: list[tuple[int, bytes]], window: int = WINDOW_WORDS):
        texts = [(item, words_of(text)) for item, text in items]
        vocabulary = sorted({word for _, words in texts for word in words})
        base = math.isqrt(len(vocabulary)) + 1
        self._symbols = {word: chr(1 + n // base) + chr(1 + base + n % base) for n, word in enumerate(vocabulary)}
        owners: dict[str, set[int]] = defaultdict(set)
        for item, words in texts:
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners["".join(map(self._symbols.__getitem__, words[at : at + window]))].add(item)
        self._automaton = ahocorasick.Automaton()
        for passage, found in owners.items():
            self._automaton.add_word(passage, (len(passage) // 2, tuple(found)))
        self._any = bool(owners)
        if self._any:
            self._automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[np.ndarray | None, set[int]]:
        """Which words are part of a benchmark passage (None: none is), and the items found."""
        if not self._any or not words:
            return None, set()
        symbols = self._symbols.get
        matches = list(self._automaton.iter("".join([symbols(word, "\0\0") for word in words])))
        if not matches:
            return None, set()
        edges, items = np.zeros(len(words) + 1, "i8"), set()
        for last, (length, found) in matches:
            end = last // 2 + 1
            edges[end - length] += 1
            edges[end] -= 1
            items.update(found)
        return np.cumsum(edges)[:-1] > 0, items


def character_spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Runs of hit words as (start, end) in characters of the original text."""
    spans: list[list[int]] = []
    before = False
    for match, inside in zip(_WORD.finditer(text), hit.tolist()):
        if inside and before:
            spans[-1][1] = match.end()
        elif inside:
            spans.append([match.start(), match.end()])
        before = inside
    return [(len(text[:a].decode()), len(text[:b].decode())) for a, b in spans]


def _shares(benchmark: DataFrame, most: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in shares of at most ``most`` bytes, so that the driver holds one share at a time."""
    share, size = [], 0
    items = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        if share and size + len(row[1]) > most:
            yield share
            share, size = [], 0
        share.append((row[0], bytes(row[1])))
        size += len(row[1])
    if share:
        yield share


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_BYTES
) -> DataFrame:
    """For every document: doc_id, n_words, n_hit, the items found and ``hit_spans`` in characters of its text.

    ``n_hit`` counts words inside any occurrence of a window; an item of fewer
    words is one window.  Null and empty texts have no words, and items without
    words, text or id match nothing.  Repeated rows are judged one by one, and
    columns besides doc_id and text are ignored.
    """
    rows = docs.select("doc_id", "text", F.array().cast("array<string>").alias("items"), F.lit(b"").alias("hit"))
    shares = _shares(benchmark, automaton_bytes)
    share = next(shares, [])
    for following in shares:
        rows = stored(_scanned(rows, share, window, last=False), "benchmark-hits")
        share = following
    return _scanned(rows, share, window, last=True)


def _scanned(rows: DataFrame, share: list[tuple[str, bytes]], window: int, last: bool) -> DataFrame:
    """Add one share's items and hit words (a bit a word) to those that ``rows`` has; sum them up if it is the last."""
    sent = rows.sparkSession.sparkContext.broadcast(share)  # at most AUTOMATON_BYTES
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_words long, n_hit long, items array<string>, items_sha256 string, hit_spans array<array<long>>"
        if last
        else rows.schema
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [item for item, _ in sent.value]
        finder = PassageFinder(list(enumerate(text for _, text in sent.value)), window)
        for batch in slices(batches):
            out = []
            for text, found, bits in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                words = words_of(text)
                hit, numbers = finder.find(words)
                if bits:
                    before = np.unpackbits(np.frombuffer(bits, "u1"), count=len(words)).astype(bool)
                    hit = before if hit is None else hit | before
                items = sorted({*found, *(names[n] for n in numbers)})
                if last:
                    digest = hashlib.sha256(",".join(items).encode()).hexdigest()
                    spans = [] if hit is None else character_spans(text, hit)
                    out.append((len(words), 0 if hit is None else int(hit.sum()), items, digest, spans))
                else:
                    out.append((items, b"" if hit is None else np.packbits(hit).tobytes()))
            kept = [batch.column(0)] if last else [batch.column(0), batch.column(1)]
            columns = [pa.array(c, t) for c, t in zip(zip(*out), _SUMS if last else _FOUND)]
            yield pa.RecordBatch.from_arrays([*kept, *columns], _SUM_NAMES if last else _FOUND_NAMES)

    return rows.mapInArrow(scan, schema)


_FOUND = (pa.list_(pa.string()), pa.binary())
_FOUND_NAMES = ("doc_id", "text", "items", "hit")
_SUMS = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.string(), pa.list_(pa.list_(pa.int64())))
_SUM_NAMES = ("doc_id", "n_words", "n_hit", "items", "items_sha256", "hit_spans")


def judged(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``benchmark_hits`` with n_items and whether the document is contaminated."""
    contaminated = (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items_sha256",
        contaminated.alias("contaminated"), "items", "hit_spans",
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged.  Rows without a doc_id are kept."""
    bad = judged(docs, benchmark).filter("contaminated").select(F.col("doc_id").alias("__bad_id")).distinct()
    return docs.join(shuffled(stored(bad, "contaminated")), F.col("doc_id") == F.col("__bad_id"), "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document of the corpus."""
    return judged(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
