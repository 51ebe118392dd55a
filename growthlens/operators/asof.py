"""As-of lookup: for each left row, the latest right row of the same key at or before its time.

Spark has no as-of join, and an equi-join on the key with a range condition
compares every left row with every right row of that key, which is quadratic
for a hot key (a person who orders very often).  Here both sides are unioned
and partitioned by (key, time bucket); inside a bucket a running ``last``
finds the latest right row at or before each left row.  Left rows with no
right row earlier in their bucket take the last right row of the key's
earlier buckets, found over a per-(key, bucket) summary that has at most one
row per key-bucket.  Work is linear in the input and no partition holds more
than one key-bucket's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.timeexpr import epoch_micros, epoch_minute


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    right_tiebreak: str,
    match_name: str = "match",
    bucket_minutes: int = 60,
) -> DataFrame:
    """Each left row plus ``match_name``: a struct of the matching right row, or NULL.

    The match is the right row with equal key whose ``right_time`` is the
    greatest value at or before the left row's ``left_time``; among right rows
    tied on that time, the smallest ``right_tiebreak`` wins.  Left rows with a
    NULL key or time get no match.  Every left row is returned exactly once.
    """
    lcols = left.columns
    rcols = right.columns

    def bucket_of(t: Column) -> Column:
        return F.floor(epoch_minute(t) / F.lit(bucket_minutes))

    rs = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(right_key).alias("_k"),
        F.col(right_time).alias("_t"),
        F.lit(0).alias("_side"),
        F.col(right_tiebreak).alias("_tb"),
        F.lit(None).cast(left.select(F.struct(*lcols)).schema[0].dataType).alias("_l"),
        F.struct(*rcols).alias("_r"),
    )
    matchable = F.col(left_key).isNotNull() & F.col(left_time).isNotNull()
    ls = left.where(matchable).select(
        F.col(left_key).alias("_k"),
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(rs.schema["_tb"].dataType).alias("_tb"),
        F.struct(*lcols).alias("_l"),
        F.lit(None).cast(rs.schema["_r"].dataType).alias("_r"),
    )
    u = rs.unionByName(ls).withColumn("_b", bucket_of(F.col("_t"))).repartition("_k", "_b")

    # Latest right row of each (key, bucket): greatest time, then smallest tiebreak.  Read
    # straight off the shared exchange, before any sort of the union.
    latest_first = F.struct((-epoch_micros(F.col("_t"))).alias("t"), F.col("_tb").alias("tb"))
    summary = u.groupBy("_k", "_b").agg(
        F.min_by("_r", F.when(F.col("_side") == 0, latest_first)).alias("_bucket_last")
    )
    # The key's latest right row in earlier buckets; one row per key-bucket, bounded by the calendar.
    wk = Window.partitionBy("_k").orderBy("_b")
    carry = summary.withColumn(
        "_carry",
        F.max_by("_bucket_last", F.when(F.col("_bucket_last").isNotNull(), F.col("_b"))).over(
            wk.rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("_k", "_b", "_carry")

    # Right rows sort before left rows at equal time ("at or before"); among right rows tied
    # on time the smallest tiebreak sorts last and so wins.  One sort of the union.
    w = Window.partitionBy("_k", "_b").orderBy(F.col("_t"), F.col("_side"), F.col("_tb").desc_nulls_last())
    right_pos = F.when(F.col("_side") == 0, F.col("_pos"))
    lefts = (
        u.join(carry, ["_k", "_b"], "left")
        .withColumn("_pos", F.row_number().over(w))
        .withColumn("_same", F.max_by("_r", right_pos).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(F.col("_side") == 1)
    )
    matched = lefts.select(
        *[F.col(f"_l.{c}").alias(c) for c in lcols],
        F.coalesce(F.col("_same"), F.col("_carry")).alias(match_name),
    )
    unmatchable = left.where(~matchable).withColumn(
        match_name, F.lit(None).cast(rs.schema["_r"].dataType)
    )
    return matched.unionByName(unmatchable)
