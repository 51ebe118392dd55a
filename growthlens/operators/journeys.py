"""What people do over time: one history per person, page-to-page flow, and credit by journeys.

One visitor (a crawler) can hold a large share of all events and may never pause,
so nothing here puts all events of a person, or of a session, into one task.
Events are numbered and linked inside (person, hour) groups, and the groups are
put together on small per-hour rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.timeexpr import epoch_minute, epoch_second
from growthlens.operators.orders import UNKNOWN_SOURCE
from growthlens.operators.sessions import clean_gap_events

# Order times that appear in a person's history, with the activity each one stands for.
ORDER_MILESTONES = {
    "purchase_at": "purchased",
    "approved_at": "approved",
    "delivered_carrier_at": "shipped",
    "delivered_customer_at": "delivered",
}


def customer_timeline(events: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per activity of a person, web events and order milestones together, numbered in time order.

    ``orders`` are staged orders and ``customers`` all account rows.  Orders of
    unknown accounts, events without user or time, and missing order times are
    left out; a resent event counts once.
    """
    web = clean_gap_events(events).select(
        F.col("user_id").alias("customer_unique_id"),
        F.col("timestamp").alias("activity_at"),
        F.lit("web").alias("feed"),
        F.col("event_type").alias("activity"),
        F.col("event_id").alias("reference_id"),
    )
    milestones = F.array(*[F.struct(F.col(c).alias("at"), F.lit(a).alias("activity")) for c, a in ORDER_MILESTONES.items()])
    shop = (
        orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .select("customer_unique_id", "order_id", F.explode(milestones).alias("_m"))
        .where(F.col("_m.at").isNotNull())
        .select(
            "customer_unique_id",
            F.col("_m.at").alias("activity_at"),
            F.lit("order").alias("feed"),
            F.col("_m.activity").alias("activity"),
            F.col("order_id").alias("reference_id"),
        )
    )
    hourly = (
        web.unionByName(shop)
        .withColumn("_hour", F.floor(epoch_second("activity_at") / 3600))
        .repartition("customer_unique_id", "_hour")
    )
    order = ["activity_at", "feed", "activity", "reference_id"]
    in_hour = Window.partitionBy("customer_unique_id", "_hour").orderBy(*order)
    # Copies of an event are equal, so they are neighbours in this order.
    same = F.lag(F.struct(*order)).over(in_hour) == F.struct(*order)
    numbered = (
        hourly.withColumn("_new", F.when(same, 0).otherwise(1))
        .withColumn("_place", F.sum("_new").over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    earlier = Window.partitionBy("customer_unique_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        numbered.groupBy("customer_unique_id", "_hour")
        .agg(F.max("_place").alias("_n"))
        .select("customer_unique_id", "_hour", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    return (
        numbered.where(F.col("_new") == 1)
        .join(hours, ["customer_unique_id", "_hour"], "left")  # always found; "left" lets Spark shuffle the rows once
        .select("customer_unique_id", (F.col("_before") + F.col("_place")).cast("long").alias("position"), *order)
    )


def page_kind(url: str) -> Column:
    """The page of a URL without its query text; all category pages are one page, and so are all product pages."""
    path = F.substring_index(F.col(url), "?", 1)
    return (
        F.when(path.startswith("/category/"), "/category").when(path.startswith("/product/"), "/product").otherwise(path)
    )


def session_page_flow(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often each page follows each other page within gap sessions.

    NULL ``from_page`` is the entry of a session and NULL ``to_page`` its exit.
    Steps inside a (user, hour) group are counted there.  What joins the groups is
    each group's first and last event around a pause: a few rows per active hour.
    """
    hourly = (
        clean_gap_events(events)
        .select("user_id", "timestamp", "event_id", page_kind("page_url").alias("_page"), epoch_minute("timestamp").alias("_minute"))
        .withColumn("_hour", F.floor(F.col("_minute") / 60))
        .repartition("user_id", "_hour")
    )
    w = Window.partitionBy("user_id", "_hour").orderBy("timestamp", "event_id")
    linked = hourly.select(
        "*",
        F.lag("_minute").over(w).alias("_prev_minute"),
        F.lag("_page").over(w).alias("_prev_page"),
        F.lead("_minute").over(w).alias("_next_minute"),
        F.coalesce(F.lag("event_id").over(w) == F.col("event_id"), F.lit(False)).alias("_copy"),
    )
    first = F.col("_prev_minute").isNull() | (F.col("_minute") - F.col("_prev_minute") > gap_minutes)
    last = F.col("_next_minute").isNull() | (F.col("_next_minute") - F.col("_minute") > gap_minutes)
    inside = (
        linked.where(~first & ~F.col("_copy"))
        .groupBy(F.col("_prev_page").alias("from_page"), F.col("_page").alias("to_page"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )

    # Per user, edges alternate: a first event, then the last one of the same run of events.
    sides = F.array_compact(F.array(F.when(first, F.lit(0)), F.when(last, F.lit(1))))
    edges = linked.where(first | last).select("user_id", "timestamp", "event_id", "_minute", "_page", F.explode(sides).alias("_side"))
    wu = Window.partitionBy("user_id").orderBy("timestamp", "event_id", "_side")
    gap_before = F.col("_minute") - F.lag("_minute").over(wu)
    gap_after = F.lead("_minute").over(wu) - F.col("_minute")
    entry = F.coalesce(gap_before > gap_minutes, F.lit(True))
    leaves = F.coalesce(gap_after > gap_minutes, F.lit(True))
    step = F.when(F.col("_side") == 0, F.struct(F.when(~entry, F.lag("_page").over(wu)).alias("f"), F.col("_page").alias("t"))).when(
        leaves, F.struct(F.col("_page").alias("f"), F.lit(None).cast("string").alias("t"))
    )
    between = (
        edges.select(step.alias("_s"))
        .where(F.col("_s").isNotNull())
        .groupBy(F.col("_s.f").alias("from_page"), F.col("_s.t").alias("to_page"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    flow = inside.unionByName(between).groupBy("from_page", "to_page").agg(F.sum("transitions").cast("long").alias("transitions"))
    # One row per pair of pages by now.
    return flow.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_page")))


def journey_steps(numbered_sessions: DataFrame) -> DataFrame:
    """How often journeys go from one channel to the next, from NULL at their start, and to NULL at their end.

    A journey is a user's sessions up to and including a converted one; what
    follows starts another.  ``converted`` tells how a journey ended.
    """
    w = Window.partitionBy("user_id").orderBy("session_index")
    s = numbered_sessions.select(
        "user_id",
        "session_index",
        F.coalesce("traffic_source", F.lit(UNKNOWN_SOURCE)).alias("_channel"),
        (F.col("is_converted") == 1).alias("_converted"),
    )
    before = F.when(~F.lag("_converted").over(w), F.lag("_channel").over(w))
    ends = F.col("_converted") | F.lead("_converted").over(w).isNull()
    into = F.struct(before.alias("from_channel"), F.col("_channel").alias("to_channel"), F.lit(False).alias("converted"))
    out = F.struct(
        F.col("_channel").alias("from_channel"), F.lit(None).cast("string").alias("to_channel"), F.col("_converted").alias("converted")
    )
    steps = s.select(F.array(into, F.when(ends, out)).alias("_steps")).select(F.explode("_steps").alias("_s"))
    return steps.where(F.col("_s").isNotNull()).groupBy("_s.from_channel", "_s.to_channel", "_s.converted").agg(
        F.count(F.lit(1)).alias("steps")
    )


def _removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Credit per channel from the counted steps between channels (see ``markov_attribution``)."""
    channels = sorted(steps["to_channel"].dropna().unique())
    place = {c: i for i, c in enumerate(channels)}
    n = len(channels)
    between, start, wins, ends = np.zeros((n, n)), np.zeros(n), np.zeros(n), np.zeros(n)
    for s in steps.itertuples():
        if pd.isna(s.from_channel):
            start[place[s.to_channel]] += s.steps
        elif pd.isna(s.to_channel):
            ends[place[s.from_channel]] += s.steps
            wins[place[s.from_channel]] += s.steps * s.converted
        else:
            between[place[s.from_channel], place[s.to_channel]] += s.steps
    sessions = start + between.sum(axis=0)
    effect = credit = np.zeros(n)
    if wins.sum() > 0:
        leaving = between.sum(axis=1) + ends
        visits = np.linalg.inv(np.eye(n) - between / leaving[:, None])  # expected visits of each channel from each other
        converts = visits @ (wins / leaving)
        first = start / start.sum()
        # Journeys lost with a channel are those that reach it and would have converted from there.
        effect = (first @ visits) / visits.diagonal() * converts / (first @ converts)
        credit = wins.sum() * effect / effect.sum()
    return pd.DataFrame(
        {
            "channel": channels,
            "sessions": sessions.round().astype("int64"),
            "conversions": wins.round().astype("int64"),
            "removal_effect": effect,
            "attributed_conversions": credit,
        }
    )


def markov_attribution(numbered_sessions: DataFrame) -> DataFrame:
    """Share conversions among channels by how many would be lost without each channel.

    Journeys are read as a Markov chain over channels.  A channel's removal effect
    is the share of conversions lost if every journey that reaches it were lost.
    Spark counts the steps; only these counts, one row per pair of channels, meet in
    one task to solve the chain.
    """
    return journey_steps(numbered_sessions).groupBy().applyInPandas(
        _removal_effects,
        "channel string, sessions long, conversions long, removal_effect double, attributed_conversions double",
    )
