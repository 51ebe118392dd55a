"""Large CSV files whose values hold line breaks, read by many tasks.

Where a record ends depends on every quote before it, so Spark reads such a file
in a single task.  Here the file is first read as lines, in parallel.  The number
of quotes in each block of the file tells whether the next block begins inside a
value; from there every block finds its own records.  The records are stored with
one line each, which Spark can split wherever it likes.

This needs quotes that stand around values and are doubled within them, as CSV
writers put them.  ``well_formed`` tells whether all records turned out that way;
other files are left to Spark's own reader.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Stands for a line break within a stored record.  Unicode reserves it for uses like this; it never occurs in text.
LINE_BREAK = "\ufdd0"

_VALUE = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
#: Values with quotes around them or without any, parted by commas.
RECORD_PATTERN = rf"\A{_VALUE}(?:,{_VALUE})*+\z"


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file of ``path``, by file metadata only."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length").alias("n")).first()["n"] or 0


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their place in the file and whether each begins inside a value."""
    lines = spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("_quotes"),
    )
    # One row a block of a file.
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("_file", "_block")
        .agg(F.sum("_quotes").alias("_quotes"))
        .select("_file", "_block", F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)).alias("_before"))
    )
    w = Window.partitionBy("_file", "_block").orderBy("_row")
    within = F.coalesce(F.sum("_quotes").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        lines.withColumn("_within", within)
        .withColumn("_header", (F.col("_block") == 0) & (F.row_number().over(w) == 1))
        .join(blocks, ["_file", "_block"])
        .withColumn("_inside", (F.col("_before") + F.col("_within")) % 2 == 1)
    )


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of headed CSV files, one row each, without the header; line breaks become ``LINE_BREAK``."""
    lines = _lines(spark, path)
    ends_open = F.col("_inside") != (F.col("_quotes") % 2 == 1)
    whole = lines.where(~F.col("_inside") & ~ends_open & ~F.col("_header")).select(F.col("value").alias("_text"))

    # Lines of longer records meet by the line that begins the record; those that go on from an earlier block have none.
    so_far = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_row", "value"))), lambda x: x["value"]), LINE_BREAK)
    pieces = (
        lines.where(F.col("_inside") | ends_open)
        .withColumn("_start", F.max(F.when(~F.col("_inside"), F.col("_row"))).over(so_far))
        .groupBy("_file", "_block", "_start")
        .agg(
            joined.alias("_text"),
            F.max("_header").alias("_header"),
            F.max_by(ends_open, "_row").alias("_open"),
        )
    )
    closed = pieces.where(F.col("_start").isNotNull() & ~F.col("_open"))

    # At most two pieces a block are left: its first lines and its last.
    in_file = Window.partitionBy("_file").orderBy("_block", F.col("_start").asc_nulls_first())
    parts = F.array_sort(F.collect_list(F.struct("_block", "_text")))
    across = (
        pieces.where(F.col("_start").isNull() | F.col("_open"))
        .withColumn("_record", F.count("_start").over(in_file))
        .groupBy("_file", "_record")
        .agg(F.array_join(F.transform(parts, lambda x: x["_text"]), LINE_BREAK).alias("_text"), F.max("_header").alias("_header"))
    )
    text = whole.unionByName(closed.where(~F.col("_header")).select("_text")).unionByName(
        across.where(~F.col("_header")).select("_text")
    )
    # In files whose lines end in \r\n, a value's line breaks read as \n, too.
    windows = F.replace(F.regexp_replace("_text", "\r$", ""), F.lit("\r" + LINE_BREAK), F.lit(LINE_BREAK))
    return text.select(F.when(F.col("_text").endswith("\r"), windows).otherwise(F.col("_text")).alias("value"))


def store_records(spark: SparkSession, path: str, folder: str) -> str:
    """Store the records of ``path`` as text with one line each, in a new folder under ``folder``; return its path."""
    stored = f"{folder.rstrip('/')}/csv-records-{uuid.uuid4().hex}"
    csv_records(spark, path).write.text(stored)
    return stored


def well_formed(spark: SparkSession, stored: str) -> bool:
    """Whether every stored record has quotes only where a CSV writer puts them."""
    return spark.read.text(stored, lineSep="\n").where(~F.col("value").rlike(RECORD_PATTERN)).isEmpty()


def restore_line_breaks(df: DataFrame) -> DataFrame:
    """Put the line breaks back into the text columns of parsed records."""
    return df.select(
        *[F.translate(f"`{c}`", LINE_BREAK, "\n").alias(c) if kind == "string" else F.col(f"`{c}`") for c, kind in df.dtypes]
    )
