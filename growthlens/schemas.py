"""Declared schemas of the six raw inputs and of the four marts.

Raw inputs are read with these schemas instead of inferring types: it avoids an
inference pass over the data and keeps zip codes and ids as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _TS, _DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WEB_EVENTS = _schema(
    ("event_id", _S), ("timestamp", _TS), ("user_id", _S), ("session_id", _S),
    ("event_type", _S), ("page_url", _S), ("source", _S), ("device", _S),
)
SHOP_ORDERS = _schema(
    ("order_id", _S), ("customer_id", _S), ("order_status", _S), ("order_purchase_timestamp", _S),
    ("order_approved_at", _S), ("order_delivered_carrier_date", _S),
    ("order_delivered_customer_date", _S), ("order_estimated_delivery_date", _S),
)
SHOP_CUSTOMERS = _schema(
    ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
    ("customer_city", _S), ("customer_state", _S),
)
ORDER_ITEMS = _schema(
    ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
    ("price", _D), ("freight_value", _D),
)
MARKETING_SPEND = _schema(("date", _DT), ("source", _S), ("cost", _D), ("sessions", _L))
AB_TEST_GROUPS = _schema(("customer_unique_id", _S), ("ab_group", _S))

RAW = {
    "web_events": WEB_EVENTS,
    "shop_orders": SHOP_ORDERS,
    "shop_customers": SHOP_CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "marketing_spend": MARKETING_SPEND,
    "ab_test_groups": AB_TEST_GROUPS,
}

FACT_SESSIONS = _schema(
    ("session_id", _S), ("user_id", _S), ("session_start_at", _TS), ("session_end_at", _TS),
    ("duration_seconds", _L), ("events_count", _L), ("page_views", _L), ("add_to_carts", _L),
    ("checkouts", _L), ("traffic_source", _S), ("device", _S), ("is_converted", _I),
)
FACT_ORDERS = _schema(
    ("order_id", _S), ("customer_id", _S), ("customer_unique_id", _S), ("session_id", _S),
    ("traffic_source", _S), ("device", _S), ("purchase_at", _TS), ("revenue", T.DecimalType(20, 2)),
    ("is_order", _I),
)
DIM_CUSTOMERS = _schema(
    ("customer_id", _S), ("customer_unique_id", _S), ("zip_code", _S), ("city", _S), ("state", _S),
    ("user_key", _S), ("total_orders", _L), ("first_order_at", _TS), ("last_order_at", _TS),
    ("recency_days", _L), ("customer_segment", _S), ("ab_group", _S),
)
FACT_DAILY_MARKETING = _schema(
    ("date", _DT), ("channel", _S), ("cost", T.DecimalType(12, 2)), ("reported_sessions", _I),
    ("attribution_sessions", _L), ("attribution_conversions", _L), ("calculated_cac", _D),
)

MARTS = {
    "fact_sessions": FACT_SESSIONS,
    "fact_orders": FACT_ORDERS,
    "dim_customers": DIM_CUSTOMERS,
    "fact_daily_marketing": FACT_DAILY_MARKETING,
}
