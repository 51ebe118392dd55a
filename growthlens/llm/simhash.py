"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints that differ in at most two bits agree in at least two of four
16-bit blocks, so each of the six pairs of blocks deals every distinct
fingerprint to one group of candidates.  A group is searched with a
hierarchical index over the Gray order, in which neighbours share most bits: a
node keeps the bits that all fingerprints below it share, a search adds up the
differences on the way down and leaves out whole nodes once there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.arrow import slices, utf8
from growthlens.llm.components import components
from growthlens.llm.storage import read_table, shuffled, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Groups of more fingerprints are dealt once more by a third of their other 32 bits; one group then
#: has at most 2^22 fingerprints.
GROUP_ROWS = 20_000

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def fingerprint_of(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text over its word shingles; 0 for a text without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    if len(words) < shingle:
        hashes = np.array([digest(joined, HASH_SEED)], "<u8")
    else:
        spans = zip(starts, ends[shingle - 1 :])
        hashes = np.fromiter((digest(joined[a : b - 1], HASH_SEED) for a, b in spans), "<u8", len(words) - shingle + 1)
    counts = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view("u1").reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every text; a null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint_of(text, shingle) for text in utf8(batch.column(1))], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


class GrayIndex:
    """Searches fingerprints, given in Gray order, for those within a number of bits."""

    FANOUT = 8

    def __init__(self, values: np.ndarray):
        patterns, masks = [values], [np.full(len(values), 2**64 - 1, "u8")]
        while len(patterns[-1]) > self.FANOUT:
            first = np.arange(0, len(patterns[-1]), self.FANOUT)
            shared = np.bitwise_and.reduceat(masks[-1], first)
            lead = np.repeat(patterns[-1][first], np.diff(np.append(first, len(patterns[-1]))))
            shared &= ~np.bitwise_or.reduceat(patterns[-1] ^ lead, first)
            patterns.append(patterns[-1][first] & shared)
            masks.append(shared)
        # A node compares only the bits that its parent does not share already.
        for level in range(len(masks) - 1):
            masks[level] = masks[level] & ~np.repeat(masks[level + 1], self.FANOUT)[: len(masks[level])]
        self._levels = list(zip(patterns, masks))[::-1]

    def search(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """All (number of the query, place of the fingerprint) that differ in at most ``max_bits``."""
        top = len(self._levels[0][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        bits = np.zeros(len(query), "u1")
        for depth, (patterns, masks) in enumerate(self._levels):
            if depth:
                query, bits = np.repeat(query, self.FANOUT), np.repeat(bits, self.FANOUT)
                node = (node[:, None] * self.FANOUT + np.arange(self.FANOUT)).ravel()
                real = node < len(patterns)
                query, node, bits = query[real], node[real], bits[real]
            bits = bits + np.bitwise_count((queries[query] ^ patterns[node]) & masks[node])
            near = bits <= max_bits
            query, node, bits = query[near], node[near], bits[near]
        return query, node


def _linked(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of a group the place of the first one it is connected to within the group."""
    root = np.arange(len(values))
    index, step = GrayIndex(values), 512
    for at in range(0, len(values), step):
        query, place = index.search(values[at : at + step], max_bits)
        while True:
            while (root[root] != root).any():
                root = root[root]
            pair = np.stack([root[query + at], root[place]])
            pair = pair[:, pair[0] != pair[1]]
            if not pair.shape[1]:
                break
            np.minimum.at(root, pair.max(axis=0), pair.min(axis=0))
    return root


def _gray_rank(bits: Column) -> Column:
    """The place of a fingerprint in Gray order, as a long that sorts like the unsigned number."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(2**63)))


def _block(number: int) -> Column:
    return F.shiftrightunsigned("fingerprint", 16 * number).bitwiseAND(F.lit(0xFFFF))


def _candidate_groups(distinct: DataFrame, group_rows: int) -> DataFrame:
    """Six rows (key, fingerprint, node) for each fingerprint, more where a group would be very large."""
    keys, finer = [], []
    pairs = [(a, b) for a in range(4) for b in range(a)]
    for number, (a, b) in enumerate(pairs):
        key = F.shiftleft(F.lit(number).cast("long"), 32).bitwiseOR(F.shiftleft(_block(a), 16)).bitwiseOR(_block(b))
        c, d = (n for n in range(4) if n not in (a, b))
        rest = F.shiftleft(_block(c), 16).bitwiseOR(_block(d))
        keys.append(F.struct(key.alias("key"), rest.alias("rest")))
    for number, (start, width) in enumerate(((0, 11), (11, 11), (22, 10))):
        part = F.shiftrightunsigned("rest", start).bitwiseAND(F.lit(2**width - 1))
        finer.append(F.shiftleft(F.lit(number + 1).cast("long"), 11).bitwiseOR(part))
    dealt = stored(distinct.select("fingerprint", "node", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "node", "k.*"), "simhash-groups")
    large = dealt.groupBy("key").count().filter(F.col("count") > group_rows).select("key", F.lit(True).alias("large"))
    parts = F.when(F.col("large"), F.array(*finer)).otherwise(F.array(F.lit(0).cast("long")))
    return dealt.join(stored(large, "simhash-large"), "key", "left").select(
        "key", F.explode(parts).alias("part"), "fingerprint", "node"
    )


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest doc_id reachable by links, of every row.

    Two rows are linked when their fingerprints differ in at most ``max_bits``
    (up to 2).  Equal fingerprints are compared once, so copies cost nothing
    more.  Texts without words share fingerprint 0.  A row without a doc_id gets
    the component of its fingerprint, or null if no row with an id is near.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("candidate groups hold all pairs of up to 2 differing bits only")
    prints = stored(fingerprints(docs, shingle), "simhash")
    distinct = prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    distinct = stored(distinct, "simhash-distinct")
    groups = _candidate_groups(distinct, group_rows)
    ordered = groups.repartition("key", "part").sortWithinPartitions("key", "part", _gray_rank(F.col("fingerprint")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the last group, which the next batch may continue

        def edges(table: np.ndarray) -> pa.RecordBatch:
            """Links within each group of ``table``, whose columns are key, part, fingerprint, node."""
            new = np.flatnonzero((np.diff(table[:2], axis=1) != 0).any(axis=0)) + 1
            starts, ends = np.concatenate([[0], new]), np.append(new, table.shape[1])
            a, b = [], []
            for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                node = table[3, start:end]
                root = node[_linked(table[2, start:end].view("u8"), max_bits)]
                a.append(node[node != root])
                b.append(root[node != root])
            joined = [pa.array(np.concatenate(x) if x else np.zeros(0, "i8")) for x in (a, b)]
            return pa.RecordBatch.from_arrays(joined, ["a", "b"])

        for batch in batches:
            table = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]).astype("i8")
            if not table.shape[1]:
                continue
            change = np.flatnonzero((table[:2] != table[:2, -1:]).any(axis=0))
            last = int(change[-1]) + 1 if len(change) else 0
            if held and (last or (held[-1][:2, -1] != table[:2, 0]).any()):
                yield edges(np.concatenate([*held, table[:, :last]], axis=1))
                held = []
            elif last:
                yield edges(table[:, :last])
            held.append(table[:, last:])
        if held:
            yield edges(np.concatenate(held, axis=1))

    linked = components(ordered.mapInArrow(link, "a long, b long"))
    merged = distinct.join(linked, distinct["node"] == linked["node"], "left").select(
        "fingerprint", F.coalesce("component", distinct["node"]).alias("component_id")
    )
    return prints.join(stored(merged, "simhash-components"), "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of their group, unchanged.

    Rows without a doc_id are kept, and so are repeated rows of a kept doc_id.
    """
    groups = near_duplicates(docs)
    later = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("__later_id")).distinct()
    return docs.join(shuffled(stored(later, "simhash-later")), F.col("doc_id") == F.col("__later_id"), "left_anti")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash group of every document of the corpus."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
