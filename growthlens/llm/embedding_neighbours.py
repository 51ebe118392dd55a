"""Near-duplicate embeddings by a forest of random-projection trees.

A tree halves the vectors of a label again and again at the median of a random
projection.  Vectors close to a cut go to both sides (spill), so near vectors
rarely part, and several trees make up for those that do.  Vectors are compared
within leaves only, in double precision.  A pair that shares several leaves
counts in one of them, so links can be counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.components import components
from growthlens.llm.storage import read_table, stored

MIN_COSINE = 0.98


@dataclass(frozen=True)
class Forest:
    """Settings: trees, vectors that the cuts are fitted on at most, and rows of a leaf.

    ``spill`` is the half-width of the overlap in standard deviations of the
    difference that a projection makes between two vectors at the limit.  A leaf
    of more than ``leaf_rows`` distinct vectors is compared in blocks, all against all.
    """

    trees: int = 4
    fit_rows: int = 50_000
    leaf_rows: int = 1_000
    spill: float = 0.8
    seed: int = 7


class Trees:
    """The cuts of all trees of all labels; ``leaves`` routes vectors through them."""

    LEVELS = 24

    def __init__(self, labels: np.ndarray, vectors: np.ndarray, share: float, settings: Forest, min_cosine: float):
        """``vectors`` is a sample of unit vectors that holds ``share`` of all rows."""
        size = vectors.shape[1] if len(vectors) else 1
        self._directions = np.random.default_rng(settings.seed).normal(size=(settings.trees, self.LEVELS, size))
        self._directions /= np.linalg.norm(self._directions, axis=2, keepdims=True)
        self._margin = settings.spill * np.sqrt(2 - 2 * min_cosine) / np.sqrt(size)
        self._cuts: dict[int, list[dict[int, float]]] = {}
        for label in np.unique(labels).tolist():
            own = vectors[labels == label]
            self._cuts[label] = [self._fit(own @ d.T, share, settings.leaf_rows) for d in self._directions]

    def _fit(self, projected: np.ndarray, share: float, leaf_rows: int) -> dict[int, float]:
        cuts, todo = {}, [(1, 0, np.arange(len(projected)))]
        while todo:
            node, level, rows = todo.pop()
            if len(rows) > max(2, leaf_rows * share) and level < self.LEVELS:
                cuts[node] = cut = float(np.median(projected[rows, level]))
                below = projected[rows, level] <= cut
                todo += [(2 * node, level + 1, rows[below]), (2 * node + 1, level + 1, rows[~below])]
        return cuts

    def leaves(self, labels: np.ndarray, vectors: np.ndarray) -> list[list[int]]:
        """The leaves of every vector over all trees, as numbers that differ between trees."""
        found: list[list[int]] = [[] for _ in labels]
        for label in np.unique(labels).tolist():
            rows = np.flatnonzero(labels == label)
            for tree, directions in enumerate(self._directions):
                cuts = self._cuts.get(label, [{}] * len(self._directions))[tree]
                projected = vectors[rows] @ directions.T if cuts else None
                todo = [(1, 0, np.arange(len(rows)))]
                while todo:
                    node, level, here = todo.pop()
                    if node not in cuts:
                        for row in rows[here].tolist():
                            found[row].append(node << 8 | tree)
                        continue
                    at = projected[here, level] - cuts[node]
                    todo.append((2 * node, level + 1, here[at <= self._margin]))
                    todo.append((2 * node + 1, level + 1, here[at >= -self._margin]))
        return [sorted(leaves) for leaves in found]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.asarray(v, "f8") for v in column.to_numpy(zero_copy_only=False)])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that both rows hold, for each pair of rows; rows are padded with different negatives."""
    same = a[:, :, None] == b[:, None, :]
    return np.where(same.any(axis=2), a, np.iinfo("i8").max).min(axis=1)


def _compare(leaf: int, columns: dict[str, np.ndarray], leaves: list, cross: bool, min_cosine: float) -> dict[str, np.ndarray]:
    """Links of a leaf's vectors: per vector the linked rows counted here, and the vector it is connected to."""
    vectors, nodes, copies = _unit(columns["v"]), columns["node"], columns["copies"]
    count, root = np.zeros(len(nodes), "i8"), np.arange(len(nodes))
    width = max(map(len, leaves))
    left, right = (np.full((len(leaves), width), pad, "i8") for pad in (-1, -2))
    for row, own in enumerate(leaves):
        left[row, : len(own)] = right[row, : len(own)] = own
    for at in range(0, len(nodes), 256):
        near = vectors[at : at + 256] @ vectors.T >= min_cosine
        a, b = np.nonzero(near)
        a += at
        keep = a < b
        if cross:  # pairs within a block are compared in the block's own group
            keep &= columns["block"][a] != columns["block"][b]
        a, b = a[keep], b[keep]
        for part in range(0, len(a), 50_000):
            x, y = a[part : part + 50_000], b[part : part + 50_000]
            here = _first_shared(left[x], right[y]) == leaf
            np.add.at(count, x[here], copies[y[here]])
            np.add.at(count, y[here], copies[x[here]])
        while len(a):
            while (root[root] != root).any():
                root = root[root]
            x, y = root[a], root[b]
            a, b = a[x != y], b[x != y]
            x, y = x[x != y], y[x != y]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
    while (root[root] != root).any():
        root = root[root]
    return {"node": nodes, "links": count, "other": nodes[root]}


def near_vectors(
    rows: DataFrame, min_cosine: float = MIN_COSINE, settings: Forest = Forest()
) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``rows`` (vec_id, embedding, label).

    Rows link when their labels are equal and the cosine of their vectors is at
    least ``min_cosine``.  Rows with a null label or vector, a zero vector, null
    or non-finite components link with nothing, and so do vectors of different
    lengths.  Equal vectors are compared once and count as linked copies.
    """
    usable = F.coalesce(
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    keys = [F.xxhash64(F.lit(n), "label", "embedding").alias(f"key{n}") for n in (0, 1)]
    columns = ["vec_id", F.xxhash64("label", F.size("embedding")).alias("label"), "embedding", usable.alias("usable"), *keys]
    keyed = stored(rows.select(*columns), "vectors")
    distinct = stored(
        keyed.filter("usable and vec_id is not null").groupBy("key0", "key1").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.min("label").alias("label"),
            F.min("embedding").alias("v"),
        ),
        "vectors-distinct",
    )
    links = stored(_leaf_links(distinct, min_cosine, settings), "vector-links")
    joined = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    summed = links.groupBy("node").agg(F.sum("links").alias("links"))
    result = (
        distinct.select("key0", "key1", "node", "copies")
        .join(summed, "node", "left")
        .join(joined, "node", "left")
        .select(
            "key0", "key1", F.lit(True).alias("usable"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return (
        keyed.select("vec_id", "usable", "key0", "key1")
        .join(stored(result, "vector-components"), ["key0", "key1", "usable"], "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _leaf_links(distinct: DataFrame, min_cosine: float, settings: Forest) -> DataFrame:
    """node, links and other (a connected node) of every vector in every leaf that holds more than one."""
    total = distinct.count()
    share = min(1.0, settings.fit_rows / max(total, 1))
    fraction = (F.pmod(F.col("key0"), F.lit(1 << 30)) / F.lit(float(1 << 30))) < share
    # At most about ``fit_rows`` vectors come to the driver to place the cuts; all rows are then routed.
    sample = distinct.filter(fraction).select("label", "v").limit(2 * settings.fit_rows).toArrow()
    sizes = np.array([len(v) for v in sample["v"].to_pylist()], "i8")
    trees = {}
    for size in np.unique(sizes).tolist():
        own = sample.filter(pa.array(sizes == size)).combine_chunks()
        trees[size] = Trees(own["label"].to_numpy(), _unit(_matrix(own["v"].combine_chunks())), share, settings, min_cosine)
    sent = distinct.sparkSession.sparkContext.broadcast(trees)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, labels = batch.column(3), batch.column(2).to_numpy()
            sizes = np.array([len(v) for v in vectors.to_numpy(zero_copy_only=False)], "i8")
            leaves: list[list[int]] = [[1 << 8]] * len(sizes)
            for size in np.intersect1d(sizes, list(sent.value)).tolist():
                rows = np.flatnonzero(sizes == size)
                found = sent.value[size].leaves(labels[rows], _unit(_matrix(vectors.take(pa.array(rows)))))
                for row, own in zip(rows.tolist(), found):
                    leaves[row] = own
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], ["node", "copies", "label", "v", "leaves"]
            )

    kind = distinct.schema["v"].dataType.simpleString()
    routed = stored(
        distinct.select("node", "copies", "label", "v").mapInArrow(
            route, f"node long, copies long, label long, v {kind}, leaves array<long>"
        ),
        "vector-leaves",
    )
    blocks = routed.select("label", F.explode("leaves").alias("leaf")).groupBy("label", "leaf").count().filter("count > 1")
    blocks = stored(blocks.select("label", "leaf", F.ceil(F.col("count") / settings.leaf_rows / 2).alias("blocks")), "vector-blocks")
    placed = (
        routed.withColumn("leaf", F.explode("leaves"))
        .join(blocks, ["label", "leaf"])
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        columns = {name: table[name].to_numpy() for name in ("node", "copies", "block")}
        columns["v"] = _matrix(table["v"].combine_chunks())
        cross = table["low"][0].as_py() != table["high"][0].as_py()
        return pa.table(_compare(table["leaf"][0].as_py(), columns, table["leaves"].to_pylist(), cross, min_cosine))

    return placed.groupBy("label", "leaf", "low", "high").applyInArrow(compare, "node long, links long, other long")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
