"""The customer dimension: one row per person with order history, recency, segment and arm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.rules import customer_segment
from growthlens.functions.timeexpr import day_gap, day_of, month_of
from growthlens.operators.orders import resolve_order_persons

DIM_COLUMNS = [
    "customer_id",
    "customer_unique_id",
    "zip_code",
    "city",
    "state",
    "user_key",
    "total_orders",
    "first_order_at",
    "last_order_at",
    "recency_days",
    "customer_segment",
    "ab_group",
]
DEFAULT_ARM = "control"


def snapshot_time(orders: DataFrame) -> DataFrame:
    """One row: the latest purchase time over orders of every status (the anchor for recency)."""
    return orders.agg(F.max("purchase_at").alias("snapshot_at"))


def order_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: number, first and last purchase time of delivered orders of the given accounts."""
    return (
        resolve_order_persons(orders, customers)
        .groupBy("customer_unique_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.min("purchase_at").alias("first_order_at"),
            F.max("purchase_at").alias("last_order_at"),
        )
    )


def dim_customers(
    kept_customers: DataFrame,
    orders: DataFrame,
    groups: DataFrame,
    history_customers: DataFrame | None = None,
    vip_days: int = 90,
    vip_orders: int = 3,
    active_days: int = 180,
) -> DataFrame:
    """The customer dimension.

    ``kept_customers`` holds one account per person and gives the descriptive
    columns.  History counts delivered orders of ``history_customers``' accounts:
    by default the kept account only; pass every account row to count orders
    placed under a person's other accounts too.  Non-buyers keep NULL history
    and are 'Churned'; people without an arm are 'control'.
    """
    history = order_history(orders, kept_customers if history_customers is None else history_customers)
    # The snapshot is a single row, so broadcasting it is bounded whatever the data size.
    snap = F.broadcast(snapshot_time(orders))
    dim = (
        kept_customers.join(history, "customer_unique_id", "left")
        .join(groups.select("customer_unique_id", F.col("ab_group").alias("_arm")), "customer_unique_id", "left")
        .crossJoin(snap)
        .withColumn("recency_days", day_gap("last_order_at", "snapshot_at"))
        .withColumn(
            "customer_segment", customer_segment("recency_days", "total_orders", vip_days, vip_orders, active_days)
        )
        .withColumn("ab_group", F.coalesce(F.col("_arm"), F.lit(DEFAULT_ARM)))
    )
    return dim.select(*DIM_COLUMNS)


def segment_migration(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People per month by their segment at the previous month's end and at this month's end.

    Counts delivered orders of every account in ``customers``.  'New' is who
    ordered for the first time in the month.  Orders are first summed per person
    and month; each such row then stands for the months up to the next one.
    """
    monthly = (
        resolve_order_persons(orders, customers)
        .where(F.col("purchase_at").isNotNull())
        .groupBy("customer_unique_id", month_of("purchase_at").alias("_since"))
        .agg(F.count(F.lit(1)).alias("_n"), F.max(day_of("purchase_at")).alias("_last"))
    )
    w = Window.partitionBy("customer_unique_id").orderBy("_since")
    states = monthly.select(
        "_since",
        "_last",
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_total"),
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_total_before"),
        F.lag("_last").over(w).alias("_last_before"),
        F.add_months(F.lead("_since").over(w), -1).alias("_until"),
    )
    # The latest month is a single row, so broadcasting it is bounded whatever the data size.
    latest = F.broadcast(snapshot_time(orders).select(month_of("snapshot_at").alias("_latest")))
    months = states.crossJoin(latest).withColumn(
        "month", F.explode(F.expr("sequence(_since, coalesce(_until, _latest), interval 1 month)"))
    )
    month_start, month_end = F.col("month"), F.last_day("month")
    previous_end = F.date_sub(month_start, 1)
    changed = month_start == F.col("_since")
    before = F.when(
        changed, customer_segment(F.datediff(previous_end, "_last_before"), "_total_before")
    ).otherwise(customer_segment(F.datediff(previous_end, "_last"), "_total"))
    return (
        months.select(
            "month",
            F.when(changed & F.col("_last_before").isNull(), "New").otherwise(before).alias("from_segment"),
            customer_segment(F.datediff(month_end, "_last"), "_total").alias("to_segment"),
        )
        .groupBy("month", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("people"))
    )
