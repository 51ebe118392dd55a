"""Pack token sequences of a fixed length from documents, almost without padding.

Only lengths matter for packing, and there are at most ``size`` of them.  So the
plan is made from the histogram of lengths, whatever the size of the corpus:

1. Lengths are grouped into coarse steps, and all patterns of up to four steps
   that fill a sequence are enumerated.
2. Non-negative least squares fits how often each pattern should be used so that
   the patterns together use up the histogram.
3. Repeat counts are rounded down.  A pattern's last place takes the longest
   document that still fits.
4. What rounding leaves over is packed best fit, longest first.

The plan says for ranges of the n-th document of a length which sequence and
offset it gets, and Spark numbers the documents of each length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from growthlens.llm.arrow import slices, texts
from growthlens.llm.storage import read_table, stored
from growthlens.llm.tokens import text_encoder, tokenizer_path

SEQUENCE_TOKENS = 2048
STEPS = 64


def patterns(steps: int = STEPS, most: int = 4) -> np.ndarray:
    """All ways to fill ``steps`` with up to ``most`` parts, largest first; a row counts the parts of each size."""
    found: list[list[int]] = []

    def extend(parts: list[int], left: int) -> None:
        if not left:
            found.append(parts)
        elif len(parts) < most:
            for part in range(min(left, parts[-1] if parts else steps), 0, -1):
                extend([*parts, part], left - part)

    extend([], steps)
    table = np.zeros((len(found), steps + 1))
    for row, parts in enumerate(found):
        np.add.at(table[row], parts, 1)
    return table[:, 1:]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least |a x - b|, by the active-set method of Lawson and Hanson."""
    n = a.shape[1]
    x, active = np.zeros(n), np.zeros(n, bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[0] + 10):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gradient.max(initial=-np.inf) <= tolerance:
            break
        active[int(gradient.argmax())] = True
        while True:
            chosen = np.flatnonzero(active)
            fit = np.linalg.lstsq(a[:, chosen], b, rcond=None)[0]
            if (fit > 0).all():
                x[:] = 0
                x[chosen] = fit
                break
            bad = fit <= 0
            old = x[chosen]
            step = (old[bad] / np.maximum(old[bad] - fit[bad], 1e-300)).min()
            x[chosen] = old + step * (fit - old)
            active &= x > 1e-12 * max(1.0, float(x.max()))
            x[~active] = 0
            if not active.any():
                return x
    return x


def plan_runs(histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Rows of (length, first rank, ranks, first sequence, offset) that place every document of the histogram.

    ``histogram[n]`` counts the documents of length n; the last index is the sequence length.
    """
    size = len(histogram) - 1
    width = -(-size // steps)
    left, used = histogram.astype("i8").copy(), np.zeros(size + 1, "i8")
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def longest(most: int, taken: Counter, least: int = 1) -> int:
        """The longest length up to ``most`` that still has a document besides ``taken``; 0 if there is none."""
        for n in np.flatnonzero(left[least : most + 1])[::-1] + least:
            if left[n] > taken[int(n)]:
                return int(n)
        return 0

    def place(lengths: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for n, count in Counter(lengths).items():
            for _ in range(count):
                runs.append((n, int(used[n]), times, sequences, offset))
                used[n] += times
                offset += n
            left[n] -= count * times
        sequences += times

    def repeats(lengths: list[int]) -> int:
        return min(int(left[n]) // count for n, count in Counter(lengths).items())

    if size >= steps and histogram.any():
        table = patterns(steps)
        binned = np.add.reduceat(np.append(left[1:], np.zeros(steps * width - size, "i8")), np.arange(0, steps * width, width))
        fitted = np.floor(nonnegative_least_squares(table.T, binned.astype("f8")) + 1e-6).astype("i8")
        for row in np.flatnonzero(fitted):
            parts = np.repeat(np.arange(steps, 0, -1), table[row, ::-1].astype("i8")).tolist()
            wanted = int(fitted[row])
            while wanted:
                lengths: list[int] = []
                for part in parts[:-1]:
                    room = min(part * width, size - sum(lengths))
                    lengths.append(longest(room, Counter(lengths), (part - 1) * width + 1))
                if 0 in lengths:
                    break  # this step has no documents left; the rest is packed below
                last = longest(size - sum(lengths), Counter(lengths))
                # Only a document of about the planned length keeps the other patterns' share.
                if last <= (parts[-1] - 1) * width:
                    break
                lengths.append(last)
                times = min(wanted, repeats(lengths))
                place(lengths, times)
                wanted -= times
    while left.any():
        lengths = []
        while n := longest(size - sum(lengths), Counter(lengths)):
            lengths.append(n)
        place(lengths, repeats(lengths))
    return np.array(runs, "i8").reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The documents' token ids in pieces of at most ``size``; only longer documents have more than one piece.

    Returns doc_id, piece, start, length and ids_crc32, and the ids themselves
    with ``with_ids``.  A document ends with id 0, so a null or empty text has
    one token.  Repeated rows are documents of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer).encode
        for batch in slices(batches):
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                ids = encode(text)
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[: len(kinds)])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 5 + with_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def ranked_by_length(pieces: DataFrame, size: int, rank: str) -> tuple[DataFrame, np.ndarray]:
    """``pieces`` with their number among those of the same ``length`` in the column ``rank``, and the histogram of lengths.

    Pieces are numbered without gathering them: each task counts its own, and
    the counts of the tasks before it are added.
    """
    kept, task = pieces.columns, "__task"

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, seen = TaskContext.get().partitionId(), np.zeros(size + 1, "i8")
        for batch in batches:
            lengths = batch.column(kept.index("length")).to_numpy(zero_copy_only=False).astype("i8")
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            ranks = np.empty(len(lengths), "i8")
            ranks[order] = seen[ordered] + np.arange(len(ordered)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(lengths, minlength=size + 1)
            extra = [pa.array(np.full(len(lengths), partition, "i4")), pa.array(ranks)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*kept, task, rank])

    schema = StructType([*pieces.schema.fields, StructField(task, IntegerType()), StructField(rank, LongType())])
    numbered = stored(pieces.mapInArrow(number, schema), "packing-pieces")
    counts = numbered.groupBy("length", task).agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(counts.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), "packing-counts")

    histogram = np.zeros(size + 1, "i8")  # at most ``size`` lengths, whatever the number of documents
    for row in firsts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    ranked = numbered.join(firsts.select("length", task, "first"), ["length", task]).select(
        *kept, (F.col(rank) + F.col("first")).alias(rank)
    )
    return ranked, histogram


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every row of ``pieces`` a sequence_id and its offset there, by its ``length`` (1 to ``size``).

    All other columns are kept; columns named sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    kept = pieces.columns
    ranked, histogram = ranked_by_length(pieces, size, "__rank")
    runs = plan_runs(histogram)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    plan = pieces.sparkSession.sparkContext.broadcast(runs)  # a few runs for each length

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = plan.value
        key = table[:, 0].astype("f8") * 2.0**40 + table[:, 1]
        for batch in batches:
            lengths = batch.column(kept.index("length")).to_numpy(zero_copy_only=False).astype("i8")
            ranks = batch.column(len(kept)).to_numpy(zero_copy_only=False).astype("i8")
            run = table[np.searchsorted(key, lengths * 2.0**40 + ranks, side="right") - 1]
            placed = [pa.array(run[:, 3] + ranks - run[:, 1]), pa.array(run[:, 4])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *placed], [*kept, "sequence_id", "offset"])

    places = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return ranked.mapInArrow(assign, StructType([*pieces.schema.fields, *places]))


def packed_documents(docs: DataFrame) -> DataFrame:
    """The documents' token pieces with their places in sequences of 2,048 tokens, one row a piece."""
    return pack(token_pieces(docs, tokenizer_path("word_bpe_49k.json")))


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus packed into sequences of 2,048 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))
