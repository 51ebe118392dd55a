"""Remove long passages that occur more than once in a corpus, to the byte.

A window of 400 bytes is repeated when the same bytes start anywhere else.  Most
windows can be settled without looking at them one by one, by prefix-free
parsing: a rolling hash over 16 bytes marks triggers, so equal passages are cut
into equal phrases wherever they stand.  The windows that start before the same
trigger form a cell, and two strings speak for a cell:

* ``inner``: the bytes that all its windows share.  If they occur once, so does every window.
* ``outer``: the bytes that its windows cover together.  If they recur, so does every window.

Only cells whose inner string recurs with different surroundings, at the ends of
copied passages, are looked at window by window; one cell stands for all equal
ones.  Strings are compared by 64-bit hashes, and all counting is done by grouped
aggregates, so a passage that most documents share is no heavier than any other.

Prose often repeats in passages that are shorter than that.  They stay, but are
counted: a window of 51 words is repeated when the same words, however spaced,
start anywhere else.  Its smallest hash of 16 words takes the place of the
trigger and of ``inner``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.arrow import slices, utf8
from growthlens.llm.storage import read_table, shuffled, stored

WINDOW = 400
TRIGGER = 16
#: One position in so many is a trigger.
TRIGGER_EVERY = 64
#: A cell's windows start within so many bytes.
CELL = 128
#: Words of a passage that is counted as repeated, and of the hashes that are compared within it.
PASSAGE = 51
PHRASE = 16
#: Bytes or words of text that are hashed at a time.
SECTION = 1 << 17
_SIZES = (1, 2, 4, 8, 16, 32, 64, 128, 256)

_rng = np.random.default_rng(20240229)
_BYTES = _rng.integers(0, 2**64, 256, dtype="u8")
_ODD = _rng.integers(0, 2**62, 32, dtype="u8") * np.uint64(4) + np.uint64(3)
_BASE = int(_ODD[30])
_POWERS, _INVERSES = (
    np.cumprod(np.append(np.uint64(1), np.full(SECTION - 1, base, "u8"))) for base in (_BASE, pow(_BASE, -1, 2**64))
)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LETTERS = np.where(_SPACE, np.uint64(0), _BYTES)


def _mix(a: np.ndarray, b: np.ndarray, seed: int) -> np.ndarray:
    x = (a ^ (b >> np.uint64(31)) ^ (b << np.uint64(33))) * _ODD[seed]
    return x ^ (x >> np.uint64(29)) ^ (a * _ODD[seed + 1])


class Hashes:
    """Hashes of a text's substrings of 256 bytes, each made of the hashes of its halves, and its triggers."""

    def __init__(self, text: bytes):
        table = _BYTES[np.frombuffer(text, "u1")]
        for level, size in enumerate(_SIZES[:-1]):
            table, second = table[:-size] * _ODD[level], table[size:]
            table += second
            if 2 * size == TRIGGER:
                self.triggers = np.flatnonzero(table * _ODD[31] < np.uint64(2**64 // TRIGGER_EVERY))
        self._table = table

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The hash of each [start, start + length), for lengths from 256 to 768."""
        table = self._table
        last = starts + lengths - 256
        middle = np.minimum(starts + 256, last)
        return _mix(_mix(table[starts], table[middle], 18), table[last], 20) + np.asarray(lengths).astype("u8")


Cells = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
Section = tuple[int, int, Sequence]


class Unit(NamedTuple):
    """What windows are made of: how a text is read, a window's length, and how cells and windows are hashed."""

    read: Callable[[bytes], Sequence]
    window: int
    cells: Callable[[list[Section]], Cells]
    hashes: Callable[[Sequence, int, int], np.ndarray]


def cells(texts: list[bytes], unit: Unit | None = None) -> Iterator[Cells]:
    """number of the text, inner hash, outer hash, first start and number of starts of all cells.

    Long texts are cut into overlapping sections, short ones are hashed together.
    """
    unit = unit or BYTES
    held: list[Section] = []
    size = 0
    for number, text in enumerate(map(unit.read, texts)):
        for at in range(0, len(text) - unit.window + 1, SECTION):
            held.append((number, at, text[at : at + SECTION + unit.window - 1]))
            size += len(held[-1][2])
            if size >= SECTION:
                yield unit.cells(held)
                held, size = [], 0
    if held:
        yield unit.cells(held)


def _byte_cells(sections: list[tuple[int, int, bytes]]) -> Cells:
    """The cells of sections (number of the text, place in it, bytes), each at least a window long."""
    numbers, places = (np.array([s[n] for s in sections], "i8") for n in (0, 1))
    ends = np.cumsum([len(s[2]) for s in sections])
    begins = np.append(0, ends[:-1])
    last = ends - WINDOW  # the last window's start in each section
    hashes = Hashes(b"".join(s[2] for s in sections))
    triggers = hashes.triggers
    own = np.searchsorted(begins, triggers, side="right") - 1
    whole = triggers + TRIGGER <= ends[own]
    triggers, own = triggers[whole], own[whole]

    steps = (WINDOW - TRIGGER) // CELL  # a trigger counts for the windows that start up to so many cells before it
    after = np.maximum(np.append(0, triggers[:-1] + 1)[: len(triggers)], begins[own])
    found: list[Cells] = []
    for step in range(steps):
        high = np.minimum(triggers - CELL * step, last[own])
        low = np.maximum(after, triggers - CELL * (step + 1) + 1)
        real = low <= high
        t, low, high, section = triggers[real], low[real], high[real], own[real]
        # What all windows of such a cell share, whichever of its starts a text has.
        inner = hashes.of(t - CELL * step, WINDOW - CELL + 1) + np.uint64(step)
        outer = _mix(hashes.of(low, high - low + WINDOW), (t - low).astype("u8"), 22)
        found.append((section, inner, outer, low, high - low + 1))

    # Windows that start further before the next trigger, or the end, stand for themselves.
    marks, section = np.append(triggers, ends - 1), np.append(own, np.arange(len(ends)))
    order = np.lexsort((marks, section))
    marks, section = marks[order], section[order]
    low = np.maximum(np.append(0, marks[:-1] + 1), begins[section])
    counts = np.maximum(np.minimum(marks - CELL * steps, last[section]) - low + 1, 0)
    alone = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    hashed = hashes.of(alone, WINDOW)
    found.append((np.repeat(section, counts), hashed, hashed, alone, np.ones(len(alone), "i8")))

    section, inner, outer, firsts, starts = map(np.concatenate, zip(*found))
    return numbers[section], inner, outer, firsts - begins[section] + places[section], starts


def window_hashes(text: bytes, first: int, count: int) -> np.ndarray:
    """The hash of each of ``count`` windows from ``first`` on."""
    return Hashes(text[first : first + count + WINDOW - 1]).of(np.arange(count), WINDOW)


def words(text: bytes) -> np.ndarray:
    """The hash of each word of a text, however long the text or the word."""
    found: list[np.ndarray] = [np.empty(0, "u8")]
    begin = 0  # of the last word
    for at in range(0, len(text), SECTION):
        piece = np.frombuffer(text, "u1", min(SECTION, len(text) - at), at)
        space = _SPACE[piece]
        starts = np.flatnonzero(~space & np.append(True, space[:-1]))
        if not len(starts):
            continue
        hashed = np.add.reduceat(_LETTERS[piece] * _POWERS[: len(piece)], starts) * _INVERSES[starts]
        if at and not starts[0] and not _SPACE[text[at - 1]]:  # the rest of a word
            found[-1][-1:] += hashed[:1] * np.uint64(pow(_BASE, at - begin, 2**64))
            starts, hashed = starts[1:], hashed[1:]
        if len(starts):
            begin = at + int(starts[-1])
            found.append(hashed)
    hashed = np.concatenate(found)
    return (hashed ^ (hashed >> np.uint64(32))) * _ODD[29]


def _phrases(hashed: np.ndarray) -> np.ndarray:
    """The hash of each 16 words in a row."""
    for level, size in enumerate(_SIZES[:4]):
        hashed = hashed[:-size] * _ODD[level] + hashed[size:]
    return hashed


def _passage_hashes(phrases: np.ndarray) -> np.ndarray:
    pairs = phrases[:-PHRASE] * _ODD[4] + phrases[PHRASE:]
    return _mix(pairs[: 2 * PHRASE - PASSAGE], pairs[PASSAGE - 2 * PHRASE :], 24)


def _word_cells(sections: list[Section]) -> Cells:
    """As for bytes; a cell's windows have the same first smallest phrase, so no two of them are equal."""
    numbers, places = (np.array([s[n] for s in sections], "i8") for n in (0, 1))
    lengths = np.array([len(s[2]) for s in sections])
    counts = lengths - PASSAGE + 1
    section = np.repeat(np.arange(len(sections)), counts)
    starts = np.arange(len(section)) + section * (PASSAGE - 1)

    phrases = _phrases(np.concatenate([s[2] for s in sections]))
    ranks = phrases ^ (phrases >> np.uint64(32))
    least = ranks
    for size in (1, 2, 4, 8, 16, PASSAGE - PHRASE + 1 - 32):
        least = np.minimum(least[:-size], least[size:])
    least, leaves = least[starts], ranks[starts] == least[starts]
    new = np.append(True, (least[1:] != least[:-1]) | leaves[:-1] | (section[1:] != section[:-1]))
    firsts = np.flatnonzero(new)
    outer = np.add.reduceat(_passage_hashes(phrases)[starts], firsts)
    within = firsts - (np.cumsum(counts) - counts)[section[firsts]]
    own = section[firsts]
    return numbers[own], least[firsts], outer, within + places[own], np.diff(firsts, append=len(starts))


def _word_windows(text: np.ndarray, first: int, count: int) -> np.ndarray:
    return _passage_hashes(_phrases(text[first : first + count + PASSAGE - 1]))


BYTES = Unit(bytes, WINDOW, _byte_cells, window_hashes)
WORDS = Unit(words, PASSAGE, _word_cells, _word_windows)
UNITS = (BYTES, WORDS)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype("u8").view("i8"))


def _cells(rows: DataFrame) -> DataFrame:
    """inner, outer, row, first, starts and unit (place in UNITS) of every cell of every text."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["inner", "outer", "row", "first", "starts", "unit"]
        for batch in slices(batches):
            rows, texts = batch.column(0).to_numpy(), utf8(batch.column(1))
            for kind, unit in enumerate(UNITS):
                for number, inner, outer, firsts, starts in cells(texts, unit):
                    places = [rows[number], firsts.astype("i4"), starts.astype("i4"), np.full(len(firsts), kind, "i1")]
                    yield pa.RecordBatch.from_arrays([_signed(inner), _signed(outer), *map(pa.array, places)], names)

    schema = "inner long, outer long, row long, first int, starts int, unit byte"
    return rows.select("row", "text").mapInArrow(parse, schema)


def _windows(rows: DataFrame, open_cells: DataFrame) -> DataFrame:
    """hash, row, start, copies and unit of every window of the given cells (row, first, starts, unit, copies)."""
    packed = open_cells.groupBy("row").agg(F.collect_list(F.struct("first", "starts", "unit", "copies")).alias("cells"))
    packed = stored(packed, "repeats-open")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            hashes, owners, starts, copies, kinds = [], [], [], [], []
            for row, text, own in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist()):
                parts = {kind: UNITS[kind].read(text) for kind in {cell["unit"] for cell in own}}
                for cell in own:
                    found = UNITS[cell["unit"]].hashes(parts[cell["unit"]], cell["first"], cell["starts"])
                    hashes.append(found)
                    owners.append(np.full(len(found), row, "i8"))
                    starts.append(np.arange(cell["first"], cell["first"] + len(found), dtype="i4"))
                    copies.append(np.full(len(found), cell["copies"], "i8"))
                    kinds.append(np.full(len(found), cell["unit"], "i1"))
            if hashes:
                places = (pa.array(np.concatenate(x)) for x in (owners, starts, copies, kinds))
                columns = [_signed(np.concatenate(hashes)), *places]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "row", "start", "copies", "unit"])

    texts = rows.select("row", "text").join(shuffled(packed), "row")
    return texts.mapInArrow(expand, "hash long, row long, start int, copies long, unit byte")


def repeated_spans(rows: DataFrame) -> DataFrame:
    """row and ``spans`` of every text (row, text) with a repeated window.

    Spans are ranges of bytes (unit 0) or words (unit 1) and may overlap.
    """
    inner = _cells(rows).select("inner").groupBy("inner").count().filter("count > 1").select("inner")
    shared = stored(_cells(rows).join(stored(inner, "repeats-inner"), "inner", "left_semi"), "repeats-cells")
    kinds = shared.groupBy("inner", "outer").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first", "starts", "unit")).alias("one")
    )
    kinds = stored(kinds, "repeats-kinds")

    window = F.when(F.col("unit") == 0, BYTES.window).otherwise(WORDS.window)
    whole = stored(kinds.filter("copies > 1").select("inner", "outer"), "repeats-whole")
    settled = shared.join(whole, ["inner", "outer"], "left_semi").select(
        "row", "unit", F.col("first").alias("start"), (F.col("first") + F.col("starts") + window - 1).alias("end")
    )

    mixed = stored(kinds.groupBy("inner").count().filter("count > 1").select("inner"), "repeats-mixed")
    open_cells = kinds.join(mixed, "inner", "left_semi").select("one.*", "copies")
    windows = stored(_windows(rows, open_cells), "repeats-windows")
    again = windows.groupBy("hash").agg(F.sum("copies").alias("n")).filter("n > 1").select("hash")
    single = windows.filter("copies = 1").join(stored(again, "repeats-again"), "hash", "left_semi")
    found = settled.union(single.select("row", "unit", "start", F.col("start") + window))
    return found.groupBy("row").agg(F.collect_list(F.struct("unit", "start", "end")).alias("spans"))


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Spans that overlap or touch, made one."""
    if not len(starts):
        return []
    order = np.argsort(starts)
    starts, tops = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > tops[:-1]))
    return list(zip(starts[new].tolist(), tops[np.append(new[1:], len(starts)) - 1].tolist()))


def _runs(spans: pa.ListArray) -> Iterator[list[list[tuple[int, int]]]]:
    """The merged spans of each text, by unit."""
    unit, start, end = (column.to_numpy() for column in spans.flatten().flatten())
    at = 0
    for count in spans.value_lengths().fill_null(0).to_pylist():
        own = slice(at, at + count)
        yield [_merged(start[own][unit[own] == n], end[own][unit[own] == n]) for n in range(len(UNITS))]
        at += count


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Cut every byte out of ``docs`` (doc_id, text) that a 400-byte string with another occurrence covers.

    Texts are taken as UTF-8 bytes, a null as empty, and matches do not cross
    documents; all occurrences go.  Returns per row doc_id, n_bytes, n_removed,
    n_spans, kept_sha256 and n_repeated_words, and the remaining bytes as ``kept``
    with ``with_text``.  n_repeated_words counts the words of the whole text in
    passages of over 50 words with another occurrence, removed or not.  Repeated
    rows are occurrences of each other.  Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    shortest = min(WINDOW, 2 * PASSAGE - 1)  # bytes that a window takes at least
    spans = stored(repeated_spans(rows.filter(F.octet_length("text") >= shortest)), "repeats-spans")
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "n_repeated_words", "kept"][: 6 + with_text]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary()][: 5 + with_text]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, (runs, passages) in zip(utf8(batch.column(1)), _runs(batch.column(2))):
                edges = [0, *(edge for run in runs for edge in run), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                n_words = sum(end - start for start, end in passages)
                row = (len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), n_words, kept)
                out.append(row[: len(kinds)])
            columns = [pa.array(c, t) for c, t in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, n_repeated_words long"
    schema += ", kept binary" * with_text
    return rows.join(shuffled(spans), "row", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of the corpus without its repeated passages.

    ``text`` shows the remaining bytes as text; where a cut went through a
    character, its other bytes appear as replacement characters.
    """
    found = remove_repeats(read_table(spark, data_dir, "documents"), with_text=True)
    return found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
