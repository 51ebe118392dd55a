"""Pack token sequences best fit, longest first, and cut documents only where a gap would need padding.

Documents longer than a window are first cut into full windows.  What is left of
them, and all shorter documents, go longest first into the open window that they
fill best.  A segment tree indexed by remaining capacity finds that window.
Pieces of one length behave alike, so one step places all that go to windows of
one capacity: the plan grows with the window's size, not with the corpus, and is
the same as placing documents one by one.

Best fit leaves gaps where the corpus has too few short documents.  So the
emptiest windows are taken apart again, and their documents, laid end to end,
are cut to fill the gaps of the others.  What then remains is less than one
window.  It goes into sequences whose lengths are powers of two, which need no
padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.arrow import slices, texts
from growthlens.llm.packing import SEQUENCE_TOKENS, ranked_by_length
from growthlens.llm.storage import read_table
from growthlens.llm.tokens import text_encoder, tokenizer_path

END_ID = 1


class OpenWindows:
    """Groups of open windows (first sequence, number) by remaining capacity, under a segment tree."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._open = [0] * (2 * self._leaves)  # groups below each node
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = self._leaves + capacity
        while node:
            self._open[node] += change
            node //= 2

    def add(self, capacity: int, first: int, number: int) -> None:
        self.groups[capacity].append((first, number))
        self._count(capacity, 1)

    def take(self, capacity: int) -> tuple[int, int]:
        self._count(capacity, -1)
        return self.groups[capacity].pop()

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of an open window that has room for ``length``."""
        node = self._leaves + length
        if self._open[node]:
            return length
        while node > 1 and not (node % 2 == 0 and self._open[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self._leaves:
            node = 2 * node + (not self._open[2 * node])
        return node - self._leaves


def best_fit_runs(histogram: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Place ``histogram[n]`` pieces of each length n; the last index is the window's size.

    Returns runs (length, first rank, first sequence, offset, pieces a window),
    ordered by length and rank, and the windows as (first sequence, number, tokens used).
    """
    size = len(histogram) - 1
    windows, sequences = OpenWindows(size), 0
    runs: list[tuple[int, int, int, int, int]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        rank, left = 0, int(histogram[length])
        while left:
            capacity = windows.tightest(length)
            if capacity is None:
                capacity, first, number = size, sequences, -(-left // (size // length))
                sequences += number
            else:
                first, number = windows.take(capacity)
            # After a piece of this length, its window is the tightest as long as another one fits.
            each = min(capacity // length, left)
            filled = min(number, left // each)
            runs.append((length, rank, first, size - capacity, each))
            windows.add(capacity - each * length, first, filled)
            if filled < number:
                windows.add(capacity, first + filled, number - filled)
            rank += filled * each
            left -= filled * each
    used = [(first, number, size - c) for c, groups in enumerate(windows.groups) for first, number in groups]
    return np.array(sorted(runs), "i8").reshape(-1, 5), [group for group in used if group[2]]


def fill_gaps(windows: list[tuple[int, int, int]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Take the emptiest windows apart to fill the others.

    Their tokens form one stream.  Returns the windows taken apart as (first
    sequence, number, tokens used, place in the stream), ordered by sequence, and
    the room for the stream as (first sequence, number, offset, tokens of room in
    each, place in the stream), ordered by place.
    """
    left = sum(number * used for _, number, used in windows) // size  # so many windows can be full
    apart, room = [], []
    place = 0
    for first, number, used in sorted(windows, key=lambda group: -group[2]):
        full = min(left, number)
        left -= full
        if full and used < size:
            room.append((first, full, used, size - used))
        if full < number:
            apart.append((first + full, number - full, used, place))
            place += (number - full) * used
    rest = place - sum(number * free for _, number, _, free in room)
    sequence = max((first + number for first, number, _ in windows), default=0)
    for bit in range(rest.bit_length() - 1, -1, -1):
        if rest >> bit & 1:
            room.append((sequence, 1, 0, 1 << bit))
            sequence += 1
    places = np.cumsum([0, *(number * free for _, number, _, free in room)])
    table = np.array(room, "i8").reshape(-1, 4)
    return np.array(sorted(apart), "i8").reshape(-1, 4), np.column_stack([table, places[:-1]]).astype("i8")


def window_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The documents' token ids cut into full windows and what is left: doc_id, start, length, doc_tokens and ids.

    A document ends with id 1, so a null or empty text has one token.  ``ids``
    are little-endian, in two bytes each where the vocabulary allows it, else in four.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), END_ID.to_bytes(4, "little")
        kind = "<u2" if encoder.n_ids <= 1 << 16 else "<u4"
        for batch in slices(batches):
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                ids = np.frombuffer(encoder.encode(text, end), "<u4").astype(kind)
                for at in range(0, len(ids), size):
                    part = ids[at : at + size]
                    rows.append((key, at, len(part), len(ids), part.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 4, pa.binary()])],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack_best_fit(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Where every token of ``docs`` (doc_id, text) goes in sequences of ``size`` tokens.

    Returns one row a piece: doc_id, start and length in its document, the crc32
    of its ids as little-endian unsigned 32-bit integers, doc_tokens,
    sequence_id and offset, and the ids themselves in that form with
    ``with_ids``.  All sequences are full but the last few, whose lengths are
    powers of two.  Rows with a null or repeated doc_id are documents of their
    own, an empty table gives no sequences, and other columns are ignored.
    """
    ranked, histogram = ranked_by_length(window_pieces(docs, tokenizer, size), size, "rank")
    runs, windows = best_fit_runs(histogram)
    # All tables together have a few rows for each length, whatever the size of the corpus.
    plan = docs.sparkSession.sparkContext.broadcast((runs, *fill_gaps(windows, size)))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"][: 7 + with_ids]
    kinds = [*[pa.int64()] * 7, pa.binary()][: 7 + with_ids]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, apart, room = plan.value
        keys = runs[:, 0].astype("f8") * 2.0**40 + runs[:, 1]
        for batch in slices(batches, 4096):
            lengths, ranks = (batch.column(n).to_numpy(zero_copy_only=False).astype("i8") for n in (2, 5))
            run = runs[np.searchsorted(keys, lengths * 2.0**40 + ranks, side="right") - 1]
            nth = ranks - run[:, 1]
            sequences, offsets = run[:, 2] + nth // run[:, 4], run[:, 3] + nth % run[:, 4] * lengths
            group = np.searchsorted(apart[:, 0], sequences, side="right") - 1
            moved = (group >= 0) & (sequences < apart[group, :2].sum(axis=1)) if len(apart) else group >= 0
            rows = []
            for n, (key, start, length, total, ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(5)))):
                ids = np.frombuffer(ids, "<u2" if len(ids) == 2 * length else "<u4").astype("<u4")
                if moved[n]:
                    first, _, used, place = apart[group[n]].tolist()
                    places = _in_gaps(room, place + (int(sequences[n]) - first) * used + int(offsets[n]), length)
                else:
                    places = [(0, length, int(sequences[n]), int(offsets[n]))]
                for at, count, sequence, offset in places:
                    part = ids[at : at + count].tobytes()
                    rows.append((key, start + at, count, zlib.crc32(part), total, sequence, offset, part)[: len(names)])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    schema = ", ".join(f"{name} {'binary' if name == 'ids' else 'long'}" for name in names)
    return ranked.mapInArrow(assign, schema)


def _in_gaps(room: np.ndarray, place: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, length, sequence, offset) of the parts into which the gaps cut ``length`` tokens from ``place`` on."""
    at = 0
    while at < length:
        first, _, offset, free, begin = room[np.searchsorted(room[:, 4], place + at, side="right") - 1].tolist()
        window, inside = divmod(place + at - begin, free)
        count = min(free - inside, length - at)
        yield at, count, first + window, offset + inside
        at += count


def best_fit_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus in sequences of 2,048 tokens, packed best fit."""
    return pack_best_fit(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
