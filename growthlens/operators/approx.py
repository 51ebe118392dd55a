"""Approximate aggregates for dashboards over the full clickstream.

Exact distinct counts need every distinct value of a group in one place;
HyperLogLog++ sketches (``approx_count_distinct``) merge map-side in fixed
memory, and ``percentile_approx`` keeps a bounded summary per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.timeexpr import day_of

# Relative standard deviation of the distinct-count sketches; 5 standard
# deviations stay within a 5% relative error.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Sketches of 2^14 bytes a day err by 0.8% (one standard deviation), merged ones too.
SKETCH_LG_K = 14


def approx_daily_unique_visitors(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct visitors per event date and source (NULL source its own group)."""
    return (
        events.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(day_of("timestamp").alias("date"), "source")
        .agg(F.approx_count_distinct("user_id", rsd).alias("visitors"))
    )


def approx_daily_distinct_sessions(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct raw session ids per event date and source; a session spanning midnight counts twice."""
    return (
        events.where(F.col("timestamp").isNotNull() & F.col("source").isNotNull() & F.col("session_id").isNotNull())
        .groupBy(day_of("timestamp").alias("date"), "source")
        .agg(F.approx_count_distinct("session_id", rsd).alias("sessions"))
    )


def approx_session_duration_quantiles(sessions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact session count and approximate median, 90th and 99th percentile duration per traffic source."""
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        sessions.groupBy("traffic_source")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
        .select(
            "traffic_source",
            "sessions",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """One row per date of an event: a distinct-count sketch of its visitors, which merges with those of other days."""
    # Ids are hashed first, since sketches pass over empty text.
    return (
        events.where(F.col("timestamp").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(day_of("timestamp").alias("date"))
        .agg(F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_LG_K).alias("visitors"))
    )


def merge_daily_sketches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored daily sketches with the new ones merged in; days without new ones keep theirs as they are."""
    merged = stored.join(new.select("date"), "date", "left_semi").unionByName(new).groupBy("date")
    return stored.join(new.select("date"), "date", "left_anti").unionByName(
        merged.agg(F.hll_union_agg("visitors").alias("visitors"))
    )


def active_visitors(daily: DataFrame) -> DataFrame:
    """Per date of the daily sketches: distinct visitors of that day and of the 7 and 30 days that end with it.

    Each day's sketch is sent to the 30 dates whose figures it counts in, so the
    work depends on the number of days alone.
    """

    def estimate(days: int):
        return F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_after") < days, F.col("visitors"))))

    return (
        daily.withColumn("_after", F.explode(F.sequence(F.lit(0), F.lit(29))))
        .groupBy(F.date_add("date", F.col("_after")).alias("date"))
        .agg(
            estimate(1).alias("daily"),
            estimate(7).alias("weekly"),
            estimate(30).alias("monthly"),
            F.count_if(F.col("_after") == 0).alias("_days"),
        )
        .where(F.col("_days") > 0)
        .drop("_days")
    )
