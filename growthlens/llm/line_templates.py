"""Drop boilerplate lines by a tree of line templates.

Lines descend a tree of fixed depth: first by their number of words, then by
their leading words, with any word that holds a digit taken as a variable
field.  In a leaf the rest of a line is looked at in up to eight fields (single
words in short lines).  A field whose value recurs across documents is part of
the template, any other field is variable.  Lines whose template is mostly fixed
and recurs across documents are boilerplate.

All counting is done by grouped aggregates on hashes, so a line that most
documents share is no heavier than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.arrow import slices, utf8
from growthlens.llm.storage import read_table, shuffled, stored

LEADING_WORDS = 2
FIELDS = 8
MIN_DOCUMENTS = 10
#: Share of a line's fields that must be fixed for its template to count.
MIN_FIXED = 0.5

VARIABLE = 0  # stands for a field of nothing but variable words
_DIGITS = bytes(range(0x30, 0x3A))


def parsed(line: bytes) -> tuple[int, list[int]] | None:
    """A line's leaf in the tree and the hashes of its fields; None for a line without words."""
    words = line.split()
    if not words:
        return None
    if len(line.translate(None, _DIGITS)) < len(line):
        words = [b"<*>" if len(w.translate(None, _DIGITS)) < len(w) else w for w in words]
    rest = words[LEADING_WORDS:]
    leaf = xxhash.xxh64_intdigest(b"%d " % len(words) + b" ".join(words[:LEADING_WORDS]))
    cuts = [len(rest) * n // min(FIELDS, len(rest)) for n in range(min(FIELDS, len(rest)) + 1)] if rest else []
    fields = (rest[a:b] for a, b in pairwise(cuts))
    return leaf, [xxhash.xxh64_intdigest(b" ".join(own)) if set(own) != {b"<*>"} else VARIABLE for own in fields]


def _row() -> Column:
    """Tells documents apart, also those that share an id; repeated rows count as one document."""
    return F.xxhash64("doc_id", "text")


def _lines(docs: DataFrame) -> DataFrame:
    """row, doc_id, line number, leaf and fields of every line with words."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for row, key, text in zip(*(batch.column(n).to_pylist() for n in (0, 1)), utf8(batch.column(2))):
                for number, line in enumerate(text.split(b"\n")):
                    if found := parsed(line):
                        rows.append((row, key, number, *found))
            ids, keys, numbers, leaves, fields = zip(*rows) if rows else ([],) * 5
            counts = np.cumsum([0, *map(len, fields)])
            flat = np.fromiter((h for own in fields for h in own), "u8", int(counts[-1])).view("i8")
            lists = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(flat))
            columns = [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(numbers, pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.array(leaves, "u8").view("i8")), lists], ["row", "doc_id", "line", "leaf", "fields"]
            )

    rows = docs.filter("doc_id is not null").select(_row().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(parse, "row long, doc_id long, line int, leaf long, fields array<long>")


def boilerplate_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``row`` and the sorted numbers (from 0) of the lines whose template recurs in ``min_documents`` documents.

    ``row`` is a hash of doc_id and text.  The first occurrence of a template, by
    doc_id and line number, is not listed, so no text is lost from the corpus.
    """
    lines = stored(_lines(docs), "lines")

    def recurring(rows: DataFrame, *keys: str) -> DataFrame:
        """Values of ``keys`` found in enough documents; a document counts once."""
        once = rows.select(*keys, "row").distinct()
        return once.groupBy(*keys).count().filter(F.col("count") >= min_documents).drop("count")

    leaves = stored(recurring(lines, "leaf"), "line-leaves")
    busy = stored(lines.join(leaves, "leaf", "left_semi"), "lines-busy")
    place = ["row", "doc_id", "line", "leaf"]
    fields = busy.select(*place, F.size("fields").alias("n"), F.posexplode("fields").alias("place", "value"))
    fixed = recurring(fields.filter(F.col("value") != VARIABLE), "leaf", "place", "value").withColumn("fixed", F.lit(1))
    # A set, because repeated rows have the same lines.
    places = F.collect_set(F.when(F.col("fixed") == 1, F.struct("place", "value")))
    templates = (
        fields.join(stored(fixed, "line-fields"), ["leaf", "place", "value"], "left")
        .groupBy(*place, "n")
        .agg(F.sort_array(places).alias("places"))
        .filter(F.size("places") >= MIN_FIXED * F.col("n"))
        .select("row", "doc_id", "line", F.xxhash64("leaf", "places").alias("template"))
    )
    # Lines of leading words only have no other fields; their leaf is their template.
    short = busy.filter(F.size("fields") == 0).select("row", "doc_id", "line", F.col("leaf").alias("template"))
    templates = stored(templates.unionByName(short), "line-templates")
    occurrence = F.struct("doc_id", "line", "row")
    common = templates.groupBy("template").agg(F.min(occurrence).alias("first")).join(recurring(templates, "template"), "template")
    dropped = templates.join(stored(common, "templates-common"), "template").filter(occurrence != F.col("first"))
    return dropped.groupBy("row").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def without_boilerplate(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, dropped: str | None = None) -> DataFrame:
    """All rows of ``docs`` with boilerplate lines taken out of ``text``; ``n_chars`` follows where there is one.

    Lines end at line feeds.  Rows with a null text or doc_id stay as they are,
    repeated rows are treated alike, and a text of nothing but boilerplate
    becomes empty unless it comes first.  ``dropped`` names an extra column for
    the numbers of the lines taken out.
    """
    found = stored(boilerplate_lines(docs, min_documents), "boilerplate")
    found = found.select(F.col("row").alias("__row"), F.col("lines").alias("__lines"))
    joined = docs.join(shuffled(found), F.col("doc_id").isNotNull() & (_row() == F.col("__row")), "left")
    kept = F.filter(F.split("text", "\n", -1), lambda line, n: ~F.array_contains("__lines", n))
    text = F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("__lines").isNull(), F.col("n_chars")).otherwise(length)
    columns = [changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns]
    extra = [F.coalesce("__lines", F.array().cast("array<int>")).alias(dropped)] if dropped else []
    return joined.select(*columns, *extra)


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without boilerplate lines, and the numbers of the lines taken out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_boilerplate(docs, dropped="dropped_lines").withColumn("n_dropped", F.size("dropped_lines").cast("long"))
