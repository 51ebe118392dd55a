"""The order mart and order attribution.

``fact_orders`` keeps delivered orders, resolves each order's account to a
person, adds revenue (sum of item prices, freight excluded) and credits the
visitor session that contains the purchase time.  First- and last-touch
attribution credit other sessions of the same person for comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.rules import money
from growthlens.functions.timeexpr import day_gap, epoch_second
from growthlens.operators.asof import asof_latest
from growthlens.operators.staging import delivered_orders

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_unique_id",
    "session_id",
    "traffic_source",
    "device",
    "purchase_at",
    "revenue",
    "is_order",
]
UNKNOWN_SOURCE = "Direct/Unknown"
UNKNOWN_DEVICE = "Unknown"
#: Numbers of 64 bits that mark purchases: about 4 MB, so they can be broadcast whatever the number of orders.
MARK_WORDS = 1 << 18
ATTRIBUTION_COLUMNS = ["order_id", "customer_unique_id", "session_id", "traffic_source", "revenue"]


def order_revenue(items: DataFrame) -> DataFrame:
    """Per order: revenue (sum of line prices, NULL prices ignored) and the number of lines.

    A repeated (order_id, order_item_id) line counts once.  Copies of a line are
    identical, so a per-line ``max`` keeps its price; both steps are hash
    aggregates over fixed-width decimals.
    """
    lines = items.groupBy("order_id", "order_item_id").agg(F.max(money("price")).alias("price"))
    return lines.groupBy("order_id").agg(
        F.sum("price").alias("order_value"),
        F.count("order_item_id").alias("items_count"),
    )


def resolve_order_persons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders joined (inner) on account to the given customer rows, giving each its person.

    Pass the one-account-per-person customers to drop orders placed under a
    person's other accounts, or every account row to keep them.
    """
    return delivered_orders(orders).select("order_id", "customer_id", "purchase_at").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id"
    )


def orders_with_revenue(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Resolved delivered orders with ``revenue`` (0.00 for an order without items)."""
    return (
        resolve_order_persons(orders, customers)
        .join(order_revenue(items), "order_id", "left")
        .withColumn("revenue", F.coalesce(F.col("order_value"), F.lit(0)).cast("decimal(20,2)"))
        .select("order_id", "customer_id", "customer_unique_id", "purchase_at", "revenue")
    )


def _session_payload(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_id", "user_id", "session_start_at", "session_end_at", "traffic_source", "device")


def _mark(user: str, hour: Column | str) -> Column:
    return F.pmod(F.xxhash64(user, hour), F.lit(64 * MARK_WORDS))


def _purchase_marks(orders: DataFrame) -> DataFrame:
    """A bit for each purchase, chosen by its person and hour, in at most ``MARK_WORDS`` rows."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("_mark") % 64).cast("int"))
    hour = F.floor(epoch_second("purchase_at") / 3600)
    marks = orders.where(F.col("purchase_at").isNotNull()).select(_mark("customer_unique_id", hour).alias("_mark"))
    return marks.groupBy(F.floor(F.col("_mark") / 64).alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def sessions_by_hour(sessions: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Sessions as struct ``_s`` under every hour they touch; given ``orders``, hardly any at hours without a purchase."""
    hour = F.floor(epoch_second("session_start_at") / 3600), F.floor(epoch_second("session_end_at") / 3600)
    listed = _session_payload(sessions).select(
        F.col("user_id").alias("_user"), F.explode(F.sequence(*hour)).alias("_hour"), F.struct("*").alias("_s")
    )
    if orders is not None:
        marked = listed.withColumn("_mark", _mark("_user", "_hour")).withColumn("_word", F.floor(F.col("_mark") / 64))
        listed = (
            marked.join(F.broadcast(_purchase_marks(orders)), "_word")
            .where(F.getbit("_bits", (F.col("_mark") % 64).cast("int")) == 1)
            .select("_user", "_hour", "_s")
        )
    return listed


def match_orders_to_sessions(orders: DataFrame, sessions: DataFrame, few_orders: bool = False) -> DataFrame:
    """Each order with the session of its person that contains the purchase time, as struct ``_s`` (or NULL).

    Both ends are inclusive.  The session need not be converted.  Sessions of
    one person must not overlap (gap sessions never do).  A session is listed
    under every hour it touches, so an order meets only the one or two sessions
    of its person's hour, and a person with very many orders is split by hour.

    With ``few_orders``, sessions at hours without a purchase of their person are
    left out before the shuffle, by a broadcast filter of limited size that may
    let others pass.  That reads the orders twice.
    """
    listed = sessions_by_hour(sessions, orders if few_orders else None)
    same = (
        (F.col("customer_unique_id") == F.col("_user"))
        & (F.floor(epoch_second("purchase_at") / 3600) == F.col("_hour"))
        & F.col("purchase_at").between(F.col("_s.session_start_at"), F.col("_s.session_end_at"))
    )
    return orders.join(listed, same, "left").drop("_user", "_hour")


def credit_sessions(orders: DataFrame, sessions: DataFrame, few_orders: bool = False) -> DataFrame:
    """Order mart rows of resolved ``orders`` with revenue.

    Unmatched orders keep a NULL session id, 'Direct/Unknown' source and
    'Unknown' device.
    """
    return match_orders_to_sessions(orders, sessions, few_orders).select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        F.col("_s.session_id").alias("session_id"),
        F.coalesce(F.col("_s.traffic_source"), F.lit(UNKNOWN_SOURCE)).alias("traffic_source"),
        F.coalesce(F.col("_s.device"), F.lit(UNKNOWN_DEVICE)).alias("device"),
        "purchase_at",
        "revenue",
        F.lit(1).alias("is_order"),
    )


def credit_again(credited: DataFrame, sessions: DataFrame) -> DataFrame:
    """Order mart rows, of which those bought during one of ``sessions`` are credited to it and the others stay as they are."""
    found = F.col("_s").isNotNull()

    def credit(column: str, unknown: str) -> Column:
        return F.when(found, F.coalesce(F.col(f"_s.{column}"), F.lit(unknown))).otherwise(F.col(column)).alias(column)

    changed = {
        "session_id": F.when(found, F.col("_s.session_id")).otherwise(F.col("session_id")).alias("session_id"),
        "traffic_source": credit("traffic_source", UNKNOWN_SOURCE),
        "device": credit("device", UNKNOWN_DEVICE),
    }
    return match_orders_to_sessions(credited, sessions, few_orders=True).select(*[changed.get(c, F.col(c)) for c in ORDER_COLUMNS])


def fact_orders(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """The order mart: one row per delivered order whose account is among ``customers``.

    ``orders``, ``customers`` and ``items`` are staged relations; ``sessions``
    is the gap-session mart.
    """
    return credit_sessions(orders_with_revenue(orders, customers, items), sessions)


def credit_all_rules(orders_df: DataFrame, sessions: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Each order (with ``revenue``) and the channel each credit rule gives it, from one as-of pass.

    ``last_touch`` is the latest session starting at or before the purchase;
    ``session_match`` is that same session when it still contains the
    purchase; ``first_touch`` is the person's first session if it began by the
    purchase.  Uncredited orders get 'Direct/Unknown' under each rule.
    """
    m = asof_latest(
        orders_df.select("order_id", "customer_unique_id", "purchase_at", "revenue"),
        _session_payload(sessions),
        left_key="customer_unique_id",
        right_key="user_id",
        left_time="purchase_at",
        right_time="session_start_at",
        right_tiebreak="session_id",
        match_name="_s",
        bucket_minutes=bucket_minutes,
    )
    first = sessions.groupBy("user_id").agg(
        F.min_by(F.struct("session_start_at", "traffic_source"), F.struct("session_start_at", "session_id")).alias("_f")
    )
    contained = F.col("_s.session_end_at") >= F.col("purchase_at")
    unknown = F.lit(UNKNOWN_SOURCE)
    return m.join(first, F.col("customer_unique_id") == F.col("user_id"), "left").select(
        "order_id",
        "revenue",
        F.coalesce(F.when(contained, F.col("_s.traffic_source")), unknown).alias("session_match"),
        F.coalesce(F.when(F.col("_f.session_start_at") <= F.col("purchase_at"), F.col("_f.traffic_source")), unknown).alias(
            "first_touch"
        ),
        F.coalesce(F.col("_s.traffic_source"), unknown).alias("last_touch"),
    )


def first_touch_attribution(fact_orders_df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Credit each order to its person's first-ever session, if that session began by the purchase.

    The first session is the earliest start, ties to the smaller session id.  A
    grouped ``min_by`` (combined map-side) finds it, so a person with very many
    sessions stays cheap; the join then has one row per person on its right.
    """
    first = sessions.groupBy("user_id").agg(
        F.min_by(F.struct("session_id", "session_start_at", "traffic_source"), F.struct("session_start_at", "session_id")).alias("_f")
    )
    j = fact_orders_df.select("order_id", "customer_unique_id", "purchase_at", "revenue").join(
        first, F.col("customer_unique_id") == F.col("user_id"), "left"
    )
    credited = F.col("_f.session_start_at") <= F.col("purchase_at")
    return j.select(
        "order_id",
        "customer_unique_id",
        F.when(credited, F.col("_f.session_id")).alias("session_id"),
        F.coalesce(F.when(credited, F.col("_f.traffic_source")), F.lit(UNKNOWN_SOURCE)).alias("traffic_source"),
        "revenue",
    )


def last_touch_attribution(fact_orders_df: DataFrame, sessions: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Credit each order to its person's latest session that began at or before the purchase.

    Ties on start go to the smaller session id; the session need not contain the
    purchase or be converted.
    """
    m = asof_latest(
        fact_orders_df.select("order_id", "customer_unique_id", "purchase_at", "revenue"),
        _session_payload(sessions),
        left_key="customer_unique_id",
        right_key="user_id",
        left_time="purchase_at",
        right_time="session_start_at",
        right_tiebreak="session_id",
        match_name="_s",
        bucket_minutes=bucket_minutes,
    )
    return m.select(
        "order_id",
        "customer_unique_id",
        F.col("_s.session_id").alias("session_id"),
        F.coalesce(F.col("_s.traffic_source"), F.lit(UNKNOWN_SOURCE)).alias("traffic_source"),
        "revenue",
    )


def orders_with_customers(orders: DataFrame, all_customers: DataFrame) -> DataFrame:
    """Delivered orders left-joined on account to every customer row (not deduplicated)."""
    return (
        delivered_orders(orders)
        .select("order_id", "customer_id", "purchase_at")
        .join(all_customers.select("customer_id", "customer_unique_id", "city", "state"), "customer_id", "left")
        .select("order_id", "customer_id", "purchase_at", "customer_unique_id", "city", "state")
    )


def delivery_performance(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Late deliveries, delivery days and freight of delivered orders per customer state.

    Orders without purchase, delivery or estimated time are left out; orders of
    unknown accounts form the NULL state.  Days are calendar days, so delivery on
    the estimated date is on time.  A repeated order line counts once.
    """
    lines = items.groupBy("order_id", "order_item_id").agg(F.max(money("freight_value")).alias("_freight"))
    freight = lines.groupBy("order_id").agg(F.sum("_freight").alias("_freight"))
    late_days = day_gap("estimated_delivery_at", "delivered_customer_at")
    late = F.col("_late_days") > 0
    return (
        delivered_orders(orders)
        .dropna(subset=["purchase_at", "delivered_customer_at", "estimated_delivery_at"])
        .select("order_id", "customer_id", late_days.alias("_late_days"), day_gap("purchase_at", "delivered_customer_at").alias("_days"))
        .join(freight, "order_id", "left")
        .join(customers.select("customer_id", "state"), "customer_id", "left")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(late).alias("late_orders"),
            (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
            F.avg("_days").alias("avg_delivery_days"),
            F.avg(F.when(late, F.col("_late_days"))).alias("avg_late_days"),
            F.coalesce(F.sum("_freight"), F.lit(0)).cast("decimal(30,2)").alias("freight"),
        )
    )
