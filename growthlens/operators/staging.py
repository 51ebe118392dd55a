"""Staging: rename, cast and clean the raw inputs into typed relations.

Each function takes the raw DataFrame and returns the staged one; nothing is
collected.  Staging keeps the raw text of ids, statuses and channels exactly as
stored, because the marts compare them as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.keys import md5_hex
from growthlens.functions.rules import money
from growthlens.functions.timeexpr import parse_timestamp_text, timestamp_text_is_bad

ORDER_TIME_COLUMNS = {
    "order_purchase_timestamp": "purchase_at",
    "order_approved_at": "approved_at",
    "order_delivered_carrier_date": "delivered_carrier_at",
    "order_delivered_customer_date": "delivered_customer_at",
    "order_estimated_delivery_date": "estimated_delivery_at",
}
DELIVERED = "delivered"
KNOWN_EVENT_TYPES = ("page_view", "add_to_cart", "checkout_start", "order_placed")


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with typed times; blank or unparsable time text becomes NULL.  No status filter."""
    return raw_orders.select(
        "order_id",
        "customer_id",
        F.col("order_status").alias("status"),
        *[parse_timestamp_text(src).alias(dst) for src, dst in ORDER_TIME_COLUMNS.items()],
    )


def split_orders_on_time_text(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged orders plus a quarantine of raw rows holding non-blank time text that does not parse.

    The quarantine keeps the raw row and names the first offending column in ``reason``.
    """
    bad = [F.when(timestamp_text_is_bad(src), F.lit(f"unparsable_{src}")) for src in ORDER_TIME_COLUMNS]
    flagged = raw_orders.withColumn("reason", F.coalesce(*bad))
    staged = stage_orders(flagged.where(F.col("reason").isNull()).drop("reason"))
    quarantine = flagged.where(F.col("reason").isNotNull())
    return staged, quarantine


def delivered_orders(orders: DataFrame, status_col: str = "status") -> DataFrame:
    """Orders whose status is exactly 'delivered' (case and spaces matter)."""
    return orders.where(F.col(status_col) == DELIVERED)


def stage_customers_all(raw_customers: DataFrame) -> DataFrame:
    """Every account row, renamed, with ``user_key`` (MD5 of the person id)."""
    return raw_customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        md5_hex("customer_unique_id").alias("user_key"),
    )


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """One account per person: the row with the greatest ``customer_id`` in text order.

    A grouped ``max_by`` instead of a ranking window: the aggregate combines
    map-side, so a person with very many accounts does not become one huge task.
    Each column has its own, so that those a query does not use are not shuffled.
    """
    cols = ["zip_code", "city", "state", "user_key"]
    kept = (
        stage_customers_all(raw_customers)
        .groupBy("customer_unique_id")
        .agg(F.max("customer_id").alias("_kept_id"), *[F.max_by(c, "customer_id").alias(c) for c in cols])
    )
    return kept.select(F.col("_kept_id").alias("customer_id"), "customer_unique_id", *cols)


def stage_items(raw_items: DataFrame) -> DataFrame:
    """Order lines with money in ``decimal(10,2)``; a repeated (order_id, order_item_id) line counts once.

    Lines are shuffled by order, which also serves sums per order and joins to orders.
    """
    return raw_items.repartition("order_id").dropDuplicates(["order_id", "order_item_id"]).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        money("price").alias("price"),
        money("freight_value").alias("freight_value"),
    )


def stage_spend(raw_spend: DataFrame) -> DataFrame:
    """Spend rows as reported: day, channel, cost to 2 decimals (half up), reported sessions as int."""
    return raw_spend.select(
        F.col("date").alias("spend_date"),
        F.col("source").alias("channel"),
        money("cost", 12).alias("cost"),
        F.col("sessions").cast("int").alias("reported_sessions"),
    )


def stage_ab_groups(raw_groups: DataFrame) -> DataFrame:
    """One arm per person; repeated assignment rows count once.

    Grouping (not ``distinct``) guarantees one row per person even if a person
    were listed under two arms, so joins never multiply sessions.
    """
    return (
        raw_groups.where(F.col("customer_unique_id").isNotNull() & F.col("ab_group").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.min("ab_group").alias("ab_group"))
    )


def stage_events(raw_events: DataFrame) -> DataFrame:
    """Clickstream under staged names: the person id, traffic source and event time are renamed.

    The marts read the raw names; this view is for consumers that expect the
    staged relation.  The tracker's raw ``session_id`` passes through.
    """
    return raw_events.select(
        "event_id",
        F.col("user_id").alias("customer_unique_id"),
        "session_id",
        "event_type",
        "page_url",
        F.col("source").alias("traffic_source"),
        "device",
        F.col("timestamp").alias("event_at"),
    )


def staged_relations(raw: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The six staged relations by name, for analysts, and the quarantine of orders with unreadable times.

    Unlike the marts' inputs, order lines and arm assignments keep repeated rows.
    """
    orders, quarantine = split_orders_on_time_text(raw["shop_orders"])
    relations = {
        "stg_orders": orders,
        "stg_customers": stage_customers(raw["shop_customers"]),
        "stg_items": raw["order_items"].withColumns({c: money(c) for c in ("price", "freight_value")}),
        "stg_web_events": stage_events(raw["web_events"]),
        "stg_marketing_spend": stage_spend(raw["marketing_spend"]),
        "stg_ab_test_groups": raw["ab_test_groups"],
    }
    return relations, quarantine


def filter_events(events: DataFrame, event_type: str | None = None, page_url: str | None = None) -> DataFrame:
    """Events whose type and/or page URL equal the given text exactly."""
    out = events
    if event_type is not None:
        out = out.where(F.col("event_type") == event_type)
    if page_url is not None:
        out = out.where(F.col("page_url") == page_url)
    return out


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL in the named columns with a default (0 for measures, 'Direct/Unknown' for source, ...)."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c) for c in df.columns]
    )


def combine_events(*feeds: DataFrame) -> DataFrame:
    """Union of event feeds by column name; duplicates are kept."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name."""
    return df.toDF(*[c.upper() for c in df.columns])
