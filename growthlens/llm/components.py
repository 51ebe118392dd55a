"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.storage import stored


def _followed(pointers: DataFrame) -> DataFrame:
    """Replace every node's target by the end of its chain of pointers, in as many jobs as doublings are needed."""
    while True:
        onward = pointers.select(F.col("node").alias("target"), F.col("target").alias("next"))
        if pointers.join(onward, "target", "left_semi").isEmpty():
            return pointers
        further = pointers.join(onward, "target", "left")
        pointers = stored(further.select("node", F.coalesce("next", "target").alias("target")), "pointers")


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b: long) to the smallest node it is connected to: node, component.

    Every node points to its smallest neighbour if that is smaller; chains of
    pointers are followed to their ends, and the edges are redrawn between the
    ends until none is left.  Each round at least halves the groups that still
    touch.  All steps are joins of stored tables and grouped minima, so a node
    with very many edges is split over tasks.  Null ends and self-links are ignored.
    """
    spark = edges.sparkSession
    edges = stored(edges.filter("a is not null and b is not null and a <> b").select("a", "b"), "edges")
    result = None
    while not edges.isEmpty():
        larger = edges.groupBy(F.greatest("a", "b").alias("node")).agg(F.min(F.least("a", "b")).alias("target"))
        ends = _followed(stored(larger, "pointers"))
        if result is None:
            nodes = edges.select("a").union(edges.select("b")).distinct()
            result = nodes.select(F.col("a").alias("node"), F.col("a").alias("component"))
        moved = ends.select(F.col("node").alias("component"), "target")
        result = stored(
            result.join(moved, "component", "left").select("node", F.coalesce("target", "component").alias("component")),
            "components",
        )
        left = ends.select(F.col("node").alias("a"), F.col("target").alias("to_a"))
        right = ends.select(F.col("node").alias("b"), F.col("target").alias("to_b"))
        redrawn = edges.join(left, "a", "left").select("b", F.coalesce("to_a", "a").alias("a"))
        redrawn = stored(redrawn, "edges").join(right, "b", "left").select("a", F.coalesce("to_b", "b").alias("b"))
        edges = stored(redrawn.filter("a <> b").distinct(), "edges")
    return result if result is not None else spark.createDataFrame([], "node long, component long")
