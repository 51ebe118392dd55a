"""Global ordering of the clickstream with 1-based positions, without funnelling rows through one task.

``orderBy`` range-partitions the rows so each task sorts one slice of the time
range.  Positions are then the slice's offset (rows in earlier slices) plus the
row's place in its slice.  ``monotonically_increasing_id`` encodes both the
slice (upper bits) and the place (lower 33 bits); a reliable checkpoint pins
them down, and the offsets come from a table with one row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def event_order() -> list[Column]:
    """Export order of the clickstream: time ascending with NULL times last, then event id."""
    return [F.col("timestamp").asc_nulls_last(), F.col("event_id").asc()]


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Rows of ``df`` sorted by ``order`` with a 1-based ``name`` column giving each row's place."""
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    slices = (
        ordered.groupBy(F.shiftright("_mid", _ROW_BITS).alias("_slice"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
    )
    # One row per slice (task) of the sort, so the broadcast is bounded by the number of partitions.
    within = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ordered.join(F.broadcast(slices.select("_slice", "_offset")), F.shiftright("_mid", _ROW_BITS) == F.col("_slice"))
        .select((F.col("_offset") + within + 1).alias(name), *df.columns)
    )
