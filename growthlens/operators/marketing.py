"""Marketing: sessions per day and channel, the daily marketing mart, acquisition cost and spend estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.rules import cpc_rate, safe_ratio
from growthlens.functions.timeexpr import day_of, month_of

DAILY_MARKETING_COLUMNS = [
    "date",
    "channel",
    "cost",
    "reported_sessions",
    "attribution_sessions",
    "attribution_conversions",
    "calculated_cac",
]


def daily_channel_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions and converted sessions per start date and traffic source (NULL source its own group)."""
    return sessions.groupBy(day_of("session_start_at").alias("date"), "traffic_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("is_converted").cast("long").alias("conversions"),
    )


def fact_daily_marketing(sessions: DataFrame, spend: DataFrame) -> DataFrame:
    """Reported spend against observed sessions and conversions per day and channel.

    A full outer join on (date, channel) with exact text; NULL keys never
    match.  Repeated spend rows for one day and channel stay separate rows.
    Missing measures are 0; CAC is cost per conversion, 0 without conversions.
    Both sides hold at most one row per day and channel, so the join is small
    whatever the event volume.
    """
    s = daily_channel_sessions(sessions)
    j = s.join(
        spend,
        (s["date"] == spend["spend_date"]) & (s["traffic_source"] == spend["channel"]),
        "full_outer",
    )
    conversions = F.coalesce(s["conversions"], F.lit(0)).cast("long")
    cost = F.coalesce(spend["cost"], F.lit(0)).cast("decimal(12,2)")
    return j.select(
        F.coalesce(s["date"], spend["spend_date"]).alias("date"),
        F.coalesce(s["traffic_source"], spend["channel"]).alias("channel"),
        cost.alias("cost"),
        F.coalesce(spend["reported_sessions"], F.lit(0)).cast("int").alias("reported_sessions"),
        F.coalesce(s["sessions"], F.lit(0)).cast("long").alias("attribution_sessions"),
        conversions.alias("attribution_conversions"),
        safe_ratio(cost, conversions).alias("calculated_cac"),
    )


def channel_cac(daily: DataFrame) -> DataFrame:
    """Per channel over all days: total spend, total conversions and their ratio (0 without conversions)."""
    return (
        daily.groupBy("channel")
        .agg(
            F.sum("cost").alias("total_spend"),
            F.sum("attribution_conversions").cast("long").alias("total_conversions"),
        )
        .withColumn("calculated_cac", safe_ratio("total_spend", "total_conversions"))
    )


def rank_channels(cac: DataFrame) -> DataFrame:
    """Channels ranked cheapest first (CAC ascending, then channel, NULL channel last).

    Free and non-converting channels tie at CAC 0 and are ordered by name.  The
    ranking window has no partition key; its input is one row per channel, so
    it stays tiny whatever the data volume.
    """
    w = Window.orderBy(F.col("calculated_cac").asc(), F.col("channel").asc_nulls_last())
    return cac.withColumn("cac_rank", F.row_number().over(w))


def monthly_channel_cac(daily: DataFrame) -> DataFrame:
    """Spend, conversions and CAC per calendar month and channel."""
    return (
        daily.groupBy(month_of("date").alias("month"), "channel")
        .agg(
            F.sum("cost").alias("spend"),
            F.sum("attribution_conversions").cast("long").alias("conversions"),
        )
        .withColumn("cac", safe_ratio("spend", "conversions"))
    )


def spend_session_reconciliation(daily: DataFrame) -> DataFrame:
    """Per channel: sessions the ad platforms reported against sessions observed on site."""
    return (
        daily.groupBy("channel")
        .agg(
            F.sum("reported_sessions").cast("long").alias("reported_sessions"),
            F.sum("attribution_sessions").cast("long").alias("attribution_sessions"),
            F.count_distinct("date").alias("days"),
        )
        .withColumn("observed_share", safe_ratio("attribution_sessions", "reported_sessions", otherwise=None))
    )


def daily_distinct_raw_sessions(events: DataFrame) -> DataFrame:
    """Exact distinct raw session ids per event date and source (rows with NULL time or source left out).

    A session spanning midnight counts on both days.
    """
    return (
        events.where(F.col("timestamp").isNotNull() & F.col("source").isNotNull())
        .groupBy(day_of("timestamp").alias("date"), "source")
        .agg(F.count_distinct("session_id").alias("sessions"))
    )


def estimate_spend(events: DataFrame, rates: dict[str, str] | None = None) -> DataFrame:
    """Spend per day and channel estimated as distinct raw sessions times a cost-per-click card, exact in cents."""
    d = daily_distinct_raw_sessions(events)
    return d.select(
        "date",
        "source",
        (F.col("sessions").cast("decimal(20,0)") * cpc_rate("source", rates)).cast("decimal(20,2)").alias("cost"),
        "sessions",
    )
