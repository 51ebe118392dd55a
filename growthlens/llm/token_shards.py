"""Token ids of a corpus as raw binary shards with keyed access.

A shard is two files.  ``<name>.ids`` holds nothing but token ids, document
after document, in two bytes each where the vocabulary allows it, else in four.  ``<name>.idx`` finds a document in it in constant time: a
minimal perfect hash maps the document's key to a slot, the slot's stored
fingerprint tells whether the key is in the shard at all, and the slot names the
row whose offsets bound the document's ids.

The hash has levels of bit fields.  A key takes the first level where no other
remaining key falls on its bit; its slot is the number of set bits before it.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.llm.arrow import slices, texts
from growthlens.llm.storage import new_folder, read_table, store_of, stored
from growthlens.llm.tokens import text_encoder, tokenizer_path

MANIFEST = "partition int, shard int, file string, n_docs long, n_tokens long"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each 64-bit key."""
    with np.errstate(over="ignore"):
        x = keys.astype("<u8") + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Minimal perfect hash of distinct 64-bit keys with a 32-bit fingerprint and a row number for each."""

    FINGERPRINT_SEED = -2

    def __init__(self, sizes: np.ndarray, words: np.ndarray, fingerprints: np.ndarray, rows: np.ndarray):
        self.sizes, self.words, self.fingerprints, self.rows = sizes, words, fingerprints, rows
        counts = np.bitwise_count(words).astype("u8")
        self._before = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("i8") if len(words) else counts.astype("i8")
        self._starts = np.concatenate([[0], np.cumsum(sizes)]).astype("i8")

    @classmethod
    def build(cls, keys: np.ndarray, rows: np.ndarray) -> KeyIndex:
        sizes, fields, left = [], [], keys.astype("<i8").view("<u8")
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = (_mixed(left, len(sizes)) % np.uint64(size)).astype("i8")
            alone = np.bincount(at, minlength=size) == 1
            fields.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[at]]
        words = np.concatenate(fields) if fields else np.zeros(0, "<u8")
        index = cls(np.array(sizes, "<i8"), words, np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<i8"))
        slots = index.slots(keys)
        index.fingerprints[slots] = index.fingerprint(keys)
        index.rows[slots] = rows
        return index

    @classmethod
    def fingerprint(cls, keys: np.ndarray) -> np.ndarray:
        return (_mixed(keys.astype("<i8").view("<u8"), cls.FINGERPRINT_SEED) >> np.uint64(32)).astype("<u4")

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 where no level has a bit for it."""
        keys = keys.astype("<i8").view("<u8")
        found, open_ = np.full(len(keys), -1, "i8"), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = (_mixed(keys[open_], level) % np.uint64(size)).astype("i8") + self._starts[level]
            word, bit = self.words[at >> 6], (at & 63).astype("u8")
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1))).astype("i8")
            found[open_[hit]] = (self._before[at >> 6] + below)[hit]
            open_ = open_[~hit]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1 for keys that are not in the index."""
        if not len(self.rows):
            return np.full(len(keys), -1, "i8")
        slots = self.slots(keys)
        known = (slots >= 0) & (self.fingerprints[slots] == self.fingerprint(keys))
        return np.where(known, self.rows[slots], -1)


class ShardWriter:
    """Writes documents to one shard; memory holds one key and one offset a document."""

    def __init__(self, folder: str, n_ids: int):
        self.file = f"{folder}/{uuid.uuid4().hex}"
        self._kind = "<u2" if n_ids <= 1 << 16 else "<u4"
        self._store, path = store_of(self.file)
        self._store.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self._path, self._ids = path, self._store.open_output_stream(path + ".ids")
        self.keys: list[int | None] = []
        self.ends: list[int] = [0]

    def add(self, key: int | None, ids: bytes) -> None:
        self._ids.write(np.frombuffer(ids, "<u4").astype(self._kind, copy=False).tobytes())
        self.keys.append(key)
        self.ends.append(self.ends[-1] + len(ids) // 4)

    def close(self) -> None:
        self._ids.close()
        keyed = np.array([k is not None for k in self.keys], "?")
        keys = np.array([k or 0 for k in self.keys], "<i8")
        distinct, first = np.unique(keys[keyed], return_index=True)
        index = KeyIndex.build(distinct, np.flatnonzero(keyed)[first])
        arrays = {
            "ends": np.array(self.ends, "<i8"), "keys": keys, "keyed": keyed, "sizes": index.sizes,
            "words": index.words, "fingerprints": index.fingerprints, "rows": index.rows,
        }
        parts = {name: [part.dtype.str, len(part)] for name, part in arrays.items()}
        head = json.dumps({"ids": self._kind, "parts": parts}).encode()
        with self._store.open_output_stream(self._path + ".idx") as out:
            out.write(len(head).to_bytes(8, "little") + head)
            for part in arrays.values():
                out.write(part.tobytes())


class Shard:
    """Reads one shard; ``get`` fetches the ids of one document by key."""

    def __init__(self, file: str):
        store, path = store_of(file)
        with store.open_input_stream(path + ".idx") as source:
            head = json.loads(source.read(int.from_bytes(source.read(8), "little")))
            part = {k: np.frombuffer(source.read(np.dtype(t).itemsize * n), t) for k, (t, n) in head["parts"].items()}
        self._kind = np.dtype(head["ids"])
        self.ends, self.keys, self.keyed = part["ends"], part["keys"], part["keyed"]
        self.index = KeyIndex(part["sizes"], part["words"], part["fingerprints"], part["rows"])
        self._ids = store.open_input_file(path + ".ids")

    def at(self, row: int) -> np.ndarray:
        """The ids of the document in a row."""
        start, end = int(self.ends[row]), int(self.ends[row + 1])
        width = self._kind.itemsize
        return np.frombuffer(self._ids.read_at(width * (end - start), width * start), self._kind).astype("<u4", copy=False)

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the document with this key (the first of repeated ones), or None."""
        row = int(self.index.find(np.array([key]))[0])
        return None if row < 0 else self.at(row)

    def rows(self) -> Iterator[tuple[int | None, np.ndarray, int]]:
        """(key, ids, start) of all documents in order, each found through the index.

        Rows of a repeated key stand together, so they follow the one that the index names.
        """
        first = self.index.find(self.keys)
        copy = np.arange(len(self.keys)) - np.searchsorted(np.where(self.keyed, self.keys, -(2**63)), self.keys)
        for row, key in enumerate(self.keys.tolist()):
            found = int(first[row] + copy[row]) if self.keyed[row] else row
            yield key if self.keyed[row] else None, self.at(found), int(self.ends[found])


def write_shards(
    docs: DataFrame, tokenizer: str, folder: str, max_tokens: int = 64_000_000, max_docs: int = 2_000_000
) -> DataFrame:
    """Write the token ids of all documents in ascending doc_id order and return the manifest, one row a shard.

    ``tokenizer`` is a tokenizer file that every executor can read.  Each
    document is encoded whole and ends with id 0; a null text is an empty one.
    Rows without a doc_id come first and have no key; repeated rows are all
    stored.  File names are new in every attempt of a task, and only those of
    attempts that counted are in the manifest, so a lost executor leaves no mix.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition = text_encoder(tokenizer, 1_200_000), TaskContext.get().partitionId()
        shard, writer = 0, None

        def closed() -> pa.RecordBatch:
            writer.close()
            row = [partition, shard, writer.file, len(writer.keys), writer.ends[-1]]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                ["partition", "shard", "file", "n_docs", "n_tokens"],
            )

        for batch in slices(batches):
            for key, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                if writer and (writer.ends[-1] >= max_tokens or len(writer.keys) >= max_docs):
                    yield closed()
                    writer, shard = None, shard + 1
                writer = writer or ShardWriter(folder, encoder.n_ids)
                writer.add(key, encoder.encode(text))
        if writer:
            yield closed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_shards(manifest: DataFrame, each: Callable[[np.ndarray], int] = zlib.crc32) -> DataFrame:
    """One row per stored document: doc_id, start among all ids of the corpus, n_tokens, and ``each`` of its ids."""
    order = Window.orderBy("partition", "shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows: list[tuple] = []
                for key, ids, start in Shard(file).rows():
                    rows.append((key, before + start, len(ids), each(ids)))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    spread = placed.select("file", "before").repartition("file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards and report every document as the files hold it."""
    docs = read_table(spark, data_dir, "documents")
    return read_shards(write_shards(docs, tokenizer_path("byte_bpe_50k.json"), new_folder(spark, "token-shards")))
