"""Analyses read from the marts: revenue and ROAS by channel, funnels, engagement, lifetime value,
segments and attribution comparisons.

Each takes mart DataFrames and returns a small report DataFrame.  Where a
report needs a grand total, the total is a one-row aggregate joined back as a
broadcast single row, which is bounded whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.rules import money, safe_ratio
from growthlens.functions.timeexpr import day_of, month_of


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per non-null event type, exact text, repeated rows included."""
    return events.where(F.col("event_type").isNotNull()).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


def revenue_by_source(orders: DataFrame) -> DataFrame:
    """Orders and revenue per traffic source of the order mart."""
    return orders.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(30,2)").alias("revenue")
    )


def roas_by_channel(orders: DataFrame, daily: DataFrame) -> DataFrame:
    """Return on ad spend per channel plus an overall row (``is_total``).

    Each side is summed per channel before the join, so the join sees one row
    per channel on each side.
    """
    rev = orders.groupBy(F.col("traffic_source").alias("channel")).agg(F.sum("revenue").alias("_rev"))
    spend = daily.where(F.col("channel").isNotNull()).groupBy("channel").agg(F.sum("cost").alias("_spend"))
    per = rev.join(spend, "channel", "full_outer").select(
        "channel",
        F.lit(False).alias("is_total"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(30,2)").alias("revenue"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(30,2)").alias("spend"),
    )
    total = per.agg(
        F.lit(None).cast("string").alias("channel"),
        F.lit(True).alias("is_total"),
        F.sum("revenue").cast("decimal(30,2)").alias("revenue"),
        F.sum("spend").cast("decimal(30,2)").alias("spend"),
    ).select(
        "channel",
        "is_total",
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(30,2)").alias("revenue"),
        F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(30,2)").alias("spend"),
    )
    return per.unionByName(total).withColumn("roas", safe_ratio("revenue", "spend", otherwise=None))


def funnel_dropoff(sessions: DataFrame) -> DataFrame:
    """Sessions reaching view, cart, checkout and order (each requiring the earlier steps) and the loss per step."""
    view = F.col("page_views") > 0
    cart = view & (F.col("add_to_carts") > 0)
    checkout = cart & (F.col("checkouts") > 0)
    order = checkout & (F.col("is_converted") == 1)
    counts = sessions.agg(
        F.count_if(view).alias("s1"), F.count_if(cart).alias("s2"), F.count_if(checkout).alias("s3"), F.count_if(order).alias("s4")
    )
    def step(n: int, name: str, reached: str, prev: str | None):
        prev_col = F.col(prev) if prev else F.lit(None).cast("long")
        return F.struct(
            F.lit(n).alias("step"), F.lit(name).alias("step_name"), F.col(reached).alias("sessions"), prev_col.alias("prev")
        )

    steps = F.explode(
        F.array(
            step(1, "view", "s1", None),
            step(2, "cart", "s2", "s1"),
            step(3, "checkout", "s3", "s2"),
            step(4, "order", "s4", "s3"),
        )
    )
    return counts.select(steps.alias("_s")).select(
        F.col("_s.step").alias("step"),
        F.col("_s.step_name").alias("step_name"),
        F.col("_s.sessions").alias("sessions"),
        F.when(F.col("_s.prev") > 0, F.lit(1.0) - F.col("_s.sessions") / F.col("_s.prev")).alias("dropoff"),
    )


def funnel_by_channel_device(sessions: DataFrame) -> DataFrame:
    """Funnel steps per traffic source and device (NULLs their own groups), with the loss per step.

    Same step rules as ``funnel_dropoff``; one grouped aggregate counts all four
    steps per group, then the steps are unpivoted.
    """
    view = F.col("page_views") > 0
    cart = view & (F.col("add_to_carts") > 0)
    checkout = cart & (F.col("checkouts") > 0)
    order = checkout & (F.col("is_converted") == 1)
    counts = sessions.groupBy("traffic_source", "device").agg(
        F.count_if(view).alias("s1"), F.count_if(cart).alias("s2"), F.count_if(checkout).alias("s3"), F.count_if(order).alias("s4")
    )

    def step(n: int, name: str, reached: str, prev: str | None):
        prev_col = F.col(prev) if prev else F.lit(None).cast("long")
        return F.struct(
            F.lit(n).alias("step"), F.lit(name).alias("step_name"), F.col(reached).alias("sessions"), prev_col.alias("prev")
        )

    steps = F.explode(
        F.array(step(1, "view", "s1", None), step(2, "cart", "s2", "s1"), step(3, "checkout", "s3", "s2"), step(4, "order", "s4", "s3"))
    )
    return counts.select("traffic_source", "device", steps.alias("_s")).select(
        "traffic_source",
        "device",
        F.col("_s.step").alias("step"),
        F.col("_s.step_name").alias("step_name"),
        F.col("_s.sessions").alias("sessions"),
        F.when(F.col("_s.prev") > 0, F.lit(1.0) - F.col("_s.sessions") / F.col("_s.prev")).alias("dropoff"),
    )


def sessions_to_purchase(numbered: DataFrame) -> DataFrame:
    """Per buyer: the number of their first converted session, from sessions with ``session_index``."""
    return (
        numbered.where(F.col("is_converted") == 1)
        .groupBy("user_id")
        .agg(F.min("session_index").cast("long").alias("sessions_to_purchase"))
    )


def dim_channels(orders: DataFrame, daily: DataFrame) -> DataFrame:
    """Distinct non-null channel texts across the order mart and the daily marketing mart."""
    return (
        orders.select(F.col("traffic_source").alias("channel"))
        .unionByName(daily.select("channel"))
        .where(F.col("channel").isNotNull())
        .distinct()
    )


def revenue_by_state(orders: DataFrame, all_customers: DataFrame) -> DataFrame:
    """Orders, revenue and revenue share per state of each order's account."""
    per = (
        orders.join(all_customers.select("customer_id", "state"), "customer_id", "left")
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(30,2)").alias("revenue"))
    )
    total = per.agg(F.sum("revenue").alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "state", "orders", "revenue", safe_ratio("revenue", "_total", otherwise=None).alias("revenue_share")
    )


def engagement_profile(sessions: DataFrame) -> DataFrame:
    """Per visitor: sessions, last session start and calendar days since it, as of the latest session overall."""
    per = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.max("session_start_at").alias("last_session_at")
    )
    latest = per.agg(F.max("last_session_at").alias("_latest"))
    return per.crossJoin(F.broadcast(latest)).select(
        "user_id",
        "sessions",
        "last_session_at",
        F.datediff(day_of("_latest"), day_of("last_session_at")).cast("long").alias("days_since_last_session"),
    )


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Per person in the order mart: orders, lifetime revenue, average order value, first and last purchase."""
    return orders.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(30,2)").alias("lifetime_revenue"),
        (F.sum("revenue").cast("double") / F.count(F.lit(1))).alias("avg_order_value"),
        F.min("purchase_at").alias("first_purchase_at"),
        F.max("purchase_at").alias("last_purchase_at"),
    )


def channel_first_touch_ltv(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Lifetime value of buyers grouped by the channel of their first-ever session.

    Per buyer in the order mart: lifetime revenue and orders, and the traffic
    source of their earliest session by (start, session id), or
    'Direct/Unknown' without sessions.  Per channel: buyers, orders, revenue
    and revenue per buyer.  Both per-person steps are map-side-combined
    aggregates, so the join sees one row per person on each side.
    """
    ltv = orders.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("revenue").alias("_revenue")
    )
    first = sessions.groupBy(F.col("user_id").alias("customer_unique_id")).agg(
        F.min_by("traffic_source", F.struct("session_start_at", "session_id")).alias("_first"),
        F.count(F.lit(1)).alias("_sessions"),
    )
    channel = F.when(F.col("_sessions").isNull(), F.lit("Direct/Unknown")).otherwise(
        F.coalesce(F.col("_first"), F.lit("Direct/Unknown"))
    )
    return (
        ltv.join(first, "customer_unique_id", "left")
        .groupBy(channel.alias("channel"))
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("_orders").cast("long").alias("orders"),
            F.sum("_revenue").cast("decimal(30,2)").alias("revenue"),
        )
        .withColumn("revenue_per_buyer", F.col("revenue").cast("double") / F.col("buyers"))
    )


def week_of(ts: str | Column) -> Column:
    """Monday of the calendar week of a zoneless time or date."""
    d = day_of(ts)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def weekly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-purchase week's buyers who order in each week since (week 0 included).

    Cohorts come from the order mart: a buyer's cohort is the week (Monday
    start) of their first purchase.  One row per (cohort_week, week_offset)
    with at least one active buyer.  People are reduced to distinct
    (person, week) pairs first, so a person who orders very often adds at most
    one row per week.
    """
    weeks = orders.select("customer_unique_id", week_of("purchase_at").alias("week")).distinct()
    cohorts = weeks.groupBy("customer_unique_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_buyers"))
    active = (
        weeks.join(cohorts, "customer_unique_id")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("active_buyers"))
    )
    return active.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        "cohort_buyers",
        "active_buyers",
        (F.col("active_buyers") / F.col("cohort_buyers")).alias("retention"),
    )


def channel_payback(orders: DataFrame, sessions: DataFrame, spend: DataFrame) -> DataFrame:
    """Revenue of each month's new buyers, month by month, against the ad spend of the month that won them.

    A buyer belongs to the month of their first order and to the channel of their
    earliest session, or to 'Direct/Unknown' if that session has no source or
    began after the order.  Each month and channel with buyers or spend has a row
    for every month up to the latest order's; ``revenue`` adds up to its end.
    People are summed up before any join, and what follows has a few rows a month.
    """
    months = F.months_between("_month", "cohort_month").cast("int")
    monthly = orders.groupBy("customer_unique_id", month_of("purchase_at").alias("_month")).agg(
        F.sum("revenue").alias("_revenue"), F.min("purchase_at").alias("_at")
    )
    buyers = monthly.groupBy("customer_unique_id").agg(F.min("_at").alias("_first_at"))
    touch = F.struct(F.col("session_start_at").alias("at"), F.col("traffic_source").alias("source"))
    first = sessions.groupBy(F.col("user_id").alias("customer_unique_id")).agg(
        F.min_by(touch, F.struct("session_start_at", "session_id")).alias("_touch")
    )
    channel = F.coalesce(F.when(F.col("_touch.at") <= F.col("_first_at"), F.col("_touch.source")), F.lit("Direct/Unknown"))
    cohorts = buyers.join(first, "customer_unique_id", "left").select(
        "customer_unique_id", month_of("_first_at").alias("cohort_month"), channel.alias("channel")
    )
    earned = (
        monthly.join(cohorts, "customer_unique_id")
        .groupBy("cohort_month", "channel", months.alias("months_since"))
        .agg(F.sum("_revenue").alias("_revenue"), F.count(F.lit(1)).alias("_buyers"))
    )
    spent = spend.groupBy(month_of("date").alias("cohort_month"), F.col("source").alias("channel")).agg(
        F.sum(F.coalesce(money("cost", 20), F.lit(0))).cast("decimal(30,2)").alias("spend")
    )
    # In their first month all buyers of a cohort order.
    size = earned.where("months_since = 0").select("cohort_month", "channel", F.col("_buyers").alias("buyers"))
    latest = orders.agg(month_of(F.max("purchase_at")).alias("_month"))
    so_far = Window.partitionBy("cohort_month", "channel").orderBy("months_since")
    return (
        size.join(spent, ["cohort_month", "channel"], "full")
        .crossJoin(F.broadcast(latest))  # one row
        .where(F.col("cohort_month") <= F.col("_month"))
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), months)))
        .join(earned.drop("_buyers"), ["cohort_month", "channel", "months_since"], "left")
        .select(
            "cohort_month",
            "channel",
            "months_since",
            F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
            F.coalesce("spend", F.lit(0)).cast("decimal(30,2)").alias("spend"),
            F.coalesce(F.sum("_revenue").over(so_far), F.lit(0)).cast("decimal(30,2)").alias("revenue"),
        )
        .withColumn("payback", safe_ratio("revenue", "spend", None))
    )


def bounce_rate_by_channel(sessions: DataFrame) -> DataFrame:
    """Share of single-event sessions per traffic source."""
    return (
        sessions.groupBy("traffic_source")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("events_count") == 1).alias("bounces"))
        .withColumn("bounce_rate", F.col("bounces") / F.col("sessions"))
    )


def conversion_rate_by_channel_device(sessions: DataFrame) -> DataFrame:
    """Sessions, conversions and conversion rate per traffic source and device."""
    return (
        sessions.groupBy("traffic_source", "device")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("is_converted").cast("long").alias("conversions"))
        .withColumn("conversion_rate", F.col("conversions") / F.col("sessions"))
    )


def channel_performance_daily(orders: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily per-channel scorecard: spend, sessions, conversions, attributed orders, revenue and ROAS."""
    mk = (
        daily.where(F.col("channel").isNotNull())
        .groupBy("date", "channel")
        .agg(
            F.sum("cost").alias("_cost"),
            F.sum("attribution_sessions").alias("_sessions"),
            F.sum("attribution_conversions").alias("_conversions"),
        )
    )
    od = orders.groupBy(day_of("purchase_at").alias("date"), F.col("traffic_source").alias("channel")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("revenue").alias("_revenue")
    )
    j = mk.join(od, ["date", "channel"], "full_outer")
    return j.select(
        "date",
        "channel",
        F.coalesce(F.col("_cost"), F.lit(0)).cast("decimal(22,2)").alias("cost"),
        F.coalesce(F.col("_sessions"), F.lit(0)).cast("long").alias("attribution_sessions"),
        F.coalesce(F.col("_conversions"), F.lit(0)).cast("long").alias("attribution_conversions"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(30,2)").alias("revenue"),
    ).withColumn("roas", safe_ratio("revenue", "cost", otherwise=None))


def customer_360(dim: DataFrame, orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per person of the dimension with segment, arm, lifetime revenue and web engagement."""
    rev = orders.groupBy("customer_unique_id").agg(F.sum("revenue").alias("_rev"))
    web = sessions.groupBy(F.col("user_id").alias("customer_unique_id")).agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.max("session_start_at").alias("last_session_at"),
        F.min_by("traffic_source", F.struct("session_start_at", "session_id")).alias("first_source"),
    )
    return (
        dim.select("customer_unique_id", "customer_segment", "ab_group", "total_orders")
        .join(rev, "customer_unique_id", "left")
        .join(web, "customer_unique_id", "left")
        .select(
            "customer_unique_id",
            "customer_segment",
            "ab_group",
            "total_orders",
            F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(30,2)").alias("lifetime_revenue"),
            F.coalesce(F.col("_sessions"), F.lit(0)).cast("long").alias("sessions"),
            "last_session_at",
            "first_source",
        )
    )


def segment_summary(dim: DataFrame) -> DataFrame:
    """People and buyers per recency-frequency segment and arm."""
    return dim.groupBy("customer_segment", "ab_group").agg(
        F.count(F.lit(1)).alias("people"), F.count("total_orders").alias("buyers")
    )


def attribution_comparison(credits: DataFrame) -> DataFrame:
    """Orders and revenue per channel under the three credit rules, side by side.

    ``credits`` has one row per order with its revenue and the channel of each
    rule (see ``orders.credit_all_rules``).  The rules are stacked and summed in
    a single grouped aggregate, so the report costs one shuffle of order rows.
    """
    rules = ("session_match", "first_touch", "last_touch")
    stacked = credits.select(
        "revenue",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("channel")) for r in rules])).alias("_c"),
    ).select("revenue", "_c.rule", "_c.channel")
    aggs = []
    for r in rules:
        hit = F.col("rule") == r
        aggs.append(F.count_if(hit).alias(f"{r}_orders"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("revenue"))), F.lit(0)).cast("decimal(30,2)").alias(f"{r}_revenue"))
    return stacked.groupBy("channel").agg(*aggs)


def attribution_coverage_monthly(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders and revenue, and the part the session match credited."""
    matched = F.col("session_id").isNotNull()
    return (
        orders.groupBy(month_of("purchase_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(matched).alias("matched_orders"),
            F.sum("revenue").cast("decimal(30,2)").alias("revenue"),
            F.coalesce(F.sum(F.when(matched, F.col("revenue"))), F.lit(0)).cast("decimal(30,2)").alias("matched_revenue"),
        )
        .withColumn("matched_share", F.col("matched_orders") / F.col("orders"))
        .select("month", "orders", "matched_orders", "matched_share", "revenue", "matched_revenue")
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Per purchase date: delivered orders and revenue, and the part credited to a web session."""
    matched = F.col("session_id").isNotNull()
    return orders.groupBy(day_of("purchase_at").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(30,2)").alias("revenue"),
        F.count_if(matched).alias("attributed_orders"),
        F.coalesce(F.sum(F.when(matched, F.col("revenue"))), F.lit(0)).cast("decimal(30,2)").alias("attributed_revenue"),
    )
