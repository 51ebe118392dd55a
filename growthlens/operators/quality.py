"""Data-quality checks and input health reports.

Row checks return the violating rows, so an empty result passes.  Reports
return one row per finding.  All are ordinary aggregates or filters; nothing
is collected to the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.operators.staging import KNOWN_EVENT_TYPES
from growthlens.functions.rules import money, safe_ratio


def check_unique(df: DataFrame, *cols: str) -> DataFrame:
    """Non-null key values that occur more than once, with their number of occurrences."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose key is NULL."""
    return df.where(F.col(col).isNull())


def negative_spend_rows(raw_spend: DataFrame) -> DataFrame:
    """Spend rows whose cost, taken to 2 decimals, is below 0; zero and NULL pass."""
    return raw_spend.select("date", "source", money("cost").alias("cost"), "sessions").where(F.col("cost") < 0)


def one_event_conversions(sessions: DataFrame) -> DataFrame:
    """Converted sessions with fewer than two events."""
    return sessions.where((F.col("is_converted") == 1) & (F.col("events_count") < 2)).select(
        "session_id", "user_id", "events_count"
    )


def _key_text(c: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def duplicate_keys(df: DataFrame, relation: str, *cols: str) -> DataFrame:
    """Key values occurring more than once in ``df`` as (relation, key_value, occurrences).

    Composite keys are joined by '|'; rows with any NULL key part are ignored.
    """
    types = dict(df.dtypes)
    dup = check_unique(df, *cols)
    key = F.concat_ws("|", *[_key_text(F.col(c), types[c]) for c in cols])
    return dup.select(F.lit(relation).alias("relation"), key.alias("key_value"), "occurrences")


def duplicate_key_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Repeated key values across the raw tables whose keys should be unique."""
    keys = {
        "shop_orders": ["order_id"],
        "shop_customers": ["customer_id"],
        "web_events": ["event_id"],
        "ab_test_groups": ["customer_unique_id"],
        "order_items": ["order_id", "order_item_id"],
        "marketing_spend": ["date", "source"],
    }
    parts = [duplicate_keys(raw[t], t, *cols) for t, cols in keys.items()]
    return reduce(DataFrame.unionByName, parts)


def null_counts(df: DataFrame, relation: str) -> DataFrame:
    """Per column: NULL rows and total rows, in one pass over the table."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns] + [F.count(F.lit(1)).alias("_total")]
    row = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in df.columns])
    )
    return row.select(F.lit(relation).alias("relation"), stacked.alias("_c"), F.col("_total").alias("total_rows")).select(
        "relation", "_c.column_name", "_c.null_rows", "total_rows"
    )


def null_count_report(raw: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every column of every raw table, zero counts included."""
    return reduce(DataFrame.unionByName, [null_counts(df, name) for name, df in raw.items()])


KINDS = {"decimal": "decimal", "int": "integer", "date": "date", "timestamp_ntz": "timestamp"}


def column_dictionary(relations: dict[str, DataFrame]) -> DataFrame:
    """Every column of every relation with its kind of value, the relation's rows and the column's NULLs."""

    def described(df: DataFrame, name: str) -> DataFrame:
        kinds = [F.lit(x) for c, t in df.dtypes for x in (c, KINDS.get(t.split("(")[0], "text"))]
        return null_counts(df, name).select(
            "relation", "column_name", F.create_map(*kinds)[F.col("column_name")].alias("kind"), "total_rows", "null_rows"
        )

    return reduce(DataFrame.unionByName, [described(df, name) for name, df in relations.items()])


def event_rejections(events: DataFrame) -> DataFrame:
    """Each raw event row with ``reason``: the first failed check, or NULL for a clean row.

    Checks in order: 'null_timestamp', 'null_user', 'null_session',
    'unknown_event_type', 'repeated' (an earlier row has the same event_id; of
    identical copies exactly one is not 'repeated').  Copies are grouped with a
    window per event id; event ids are near-unique, so partitions stay small.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("event_id").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("timestamp", "user_id", "session_id", "event_type", "page_url", "source", "device")]
    )
    structural = (
        F.when(F.col("timestamp").isNull(), "null_timestamp")
        .when(F.col("user_id").isNull(), "null_user")
        .when(F.col("session_id").isNull(), "null_session")
        .when(~F.col("event_type").isin(*KNOWN_EVENT_TYPES) | F.col("event_type").isNull(), "unknown_event_type")
    )
    return events.withColumn("_n", F.row_number().over(w)).withColumn(
        "reason", F.coalesce(structural, F.when(F.col("_n") > 1, F.lit("repeated")))
    ).drop("_n")


def web_buyers(events: DataFrame) -> DataFrame:
    """Distinct non-null visitors with an 'order_placed' event."""
    return (
        events.where((F.col("event_type") == "order_placed") & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


def real_buyers(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Distinct people with an account that has at least one order of any status."""
    accounts = raw_orders.select("customer_id").distinct()
    return (
        raw_customers.join(accounts, "customer_id", "left_semi")
        .where(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id")
        .distinct()
    )


def matched_buyers(events: DataFrame, raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Web buyers that are also real buyers."""
    real = real_buyers(raw_customers, raw_orders)
    return web_buyers(events).join(real, F.col("user_id") == F.col("customer_unique_id"), "left_semi").select(
        F.col("user_id").alias("customer_unique_id")
    )


def orphan_buyers(events: DataFrame, raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Web buyers with no order in the order system."""
    real = real_buyers(raw_customers, raw_orders)
    return web_buyers(events).join(real, F.col("user_id") == F.col("customer_unique_id"), "left_anti")


def verify_raw_data(
    events: DataFrame,
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    raw_groups: DataFrame,
    balance_low: float = 0.48,
    balance_high: float = 0.52,
) -> DataFrame:
    """One-row health report: volumes, estimated conversion, buyer linkage and arm balance.

    Each part is a single aggregate; the one-row parts are combined by cross
    joins of single rows.
    """
    ev = events.agg(
        F.count(F.lit(1)).alias("total_web_events"),
        F.count_if(F.col("page_url") == "/home").alias("home_views"),
        F.count_if(F.col("event_type") == "order_placed").alias("orders_placed"),
    )
    orders_n = raw_orders.agg(F.count(F.lit(1)).alias("total_orders"))
    arms = raw_groups.agg(
        F.count(F.lit(1)).alias("total_ab_assignments"),
        F.count_if(F.col("ab_group") == "control").alias("_control"),
        F.count(F.col("ab_group")).alias("_armed"),
    )
    web = web_buyers(events)
    real = real_buyers(raw_customers, raw_orders)
    linkage = web.join(real, F.col("user_id") == F.col("customer_unique_id"), "full_outer").agg(
        F.count("user_id").alias("web_buyers"),
        F.count("customer_unique_id").alias("real_buyers"),
        F.count_if(F.col("user_id").isNotNull() & F.col("customer_unique_id").isNotNull()).alias("matching_buyers"),
    )
    control_share = safe_ratio("_control", "_armed", otherwise=None)
    return (
        orders_n.crossJoin(ev)
        .crossJoin(arms)
        .crossJoin(linkage)
        .select(
            "total_orders",
            "total_web_events",
            "total_ab_assignments",
            "home_views",
            "orders_placed",
            (F.lit(100.0) * safe_ratio("orders_placed", "home_views")).alias("conversion_rate_pct"),
            "web_buyers",
            "real_buyers",
            "matching_buyers",
            (F.col("web_buyers") == F.col("matching_buyers")).alias("buyers_pass"),
            control_share.alias("control_share"),
            F.coalesce((control_share > balance_low) & (control_share < balance_high), F.lit(False)).alias(
                "balance_pass"
            ),
        )
    )


def recover_users(events: DataFrame) -> DataFrame:
    """Each event once, with a missing user taken from its raw session where that names exactly one.

    ``recovered`` tells which users were filled in.  Only events that lack a user
    take part in the join, so a session id that many events share moves few rows.
    """
    once = events.dropDuplicates(["event_id"])
    lacks = F.col("user_id").isNull() & F.col("session_id").isNotNull()
    owners = (
        events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("user_id").alias("_owner"), F.max("user_id").alias("_other"))
        .where(F.col("_owner") == F.col("_other"))
        .select("session_id", "_owner")
    )
    found = (
        once.where(lacks)
        .join(owners, "session_id", "left")
        .withColumn("user_id", F.col("_owner"))
        .select(*events.columns, F.col("_owner").isNotNull().alias("recovered"))
    )
    return once.where(~lacks).withColumn("recovered", F.lit(False)).unionByName(found)


#: One bit for each hour of the day.
ALL_HOURS = 2**24 - 1


def crawlers(events: DataFrame) -> DataFrame:
    """Users seen in every hour of the day, over all days together, who never placed an order."""
    hour = F.call_function("shiftleft", F.lit(1), F.hour("timestamp"))
    ordered = F.count_if(F.col("event_type") == "order_placed")
    return (
        events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id")
        .agg(F.bit_or(hour).alias("_hours"), ordered.alias("_orders"))
        .where((F.col("_hours") == ALL_HOURS) & (F.col("_orders") == 0))
        .select("user_id")
    )


def mark_crawler_sessions(sessions: DataFrame, crawler_users: DataFrame) -> DataFrame:
    """Sessions with ``is_crawler``: whether their user is one of ``crawler_users``."""
    marks = crawler_users.withColumn("is_crawler", F.lit(True))
    return sessions.join(marks, "user_id", "left").select(
        *sessions.columns, F.coalesce("is_crawler", F.lit(False)).alias("is_crawler")
    )


def crawler_distortion(screened: DataFrame, crawler_sessions: DataFrame) -> DataFrame:
    """Per traffic source: sessions, those of crawlers, and the conversion rate with and without them."""
    both = screened.withColumn("_c", F.lit(0)).unionByName(crawler_sessions.withColumn("_c", F.lit(1)))
    return (
        both.groupBy("traffic_source")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("_c").alias("crawler_sessions"), F.sum("is_converted").alias("_all"),
             F.sum(F.when(F.col("_c") == 0, F.col("is_converted"))).alias("_screened"))
        .select(
            "traffic_source",
            "sessions",
            "crawler_sessions",
            safe_ratio(F.col("_all"), F.col("sessions")).alias("conversion_rate"),
            safe_ratio(F.col("_screened"), F.col("sessions") - F.col("crawler_sessions"), None).alias("screened_conversion_rate"),
        )
    )
