"""Lazy composition of the four marts from the raw inputs.

``MartBuilder`` stages the six raw inputs once and exposes each mart as a
lazy DataFrame.  Nothing runs until an action; callers decide what to store.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from growthlens.operators import customers, marketing, orders, sessions, staging
from growthlens.sources.raw import read_raw


class MartBuilder:
    """The marts over one set of raw inputs (a dict of raw DataFrames by table name)."""

    def __init__(self, raw: dict[str, DataFrame], bucket_minutes: int = 60):
        self.raw = raw
        self.bucket_minutes = bucket_minutes

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, fmt: str = "parquet", **kw) -> "MartBuilder":
        lazy = _LazyRaw(spark, data_dir, fmt)
        return cls(lazy, **kw)

    # staged inputs
    @cached_property
    def orders(self) -> DataFrame:
        return staging.stage_orders(self.raw["shop_orders"])

    @cached_property
    def customers(self) -> DataFrame:
        return staging.stage_customers(self.raw["shop_customers"])

    @cached_property
    def all_customers(self) -> DataFrame:
        return staging.stage_customers_all(self.raw["shop_customers"])

    @cached_property
    def items(self) -> DataFrame:
        # Revenue dedupes lines itself with a hash aggregate; only the columns it reads are kept.
        return self.raw["order_items"].select("order_id", "order_item_id", "price")

    @cached_property
    def spend(self) -> DataFrame:
        return staging.stage_spend(self.raw["marketing_spend"])

    @cached_property
    def groups(self) -> DataFrame:
        return staging.stage_ab_groups(self.raw["ab_test_groups"])

    @property
    def events(self) -> DataFrame:
        return self.raw["web_events"]

    # marts
    @cached_property
    def tagged_events(self) -> DataFrame:
        return sessions.tag_sessions(self.events, bucket_minutes=self.bucket_minutes)

    @cached_property
    def numbered_sessions(self) -> DataFrame:
        """The session mart's rows with each session's number for its user."""
        return sessions.numbered_sessions(self.events, bucket_minutes=self.bucket_minutes)

    @cached_property
    def fact_sessions(self) -> DataFrame:
        return sessions.fact_sessions(self.events, bucket_minutes=self.bucket_minutes)

    @cached_property
    def orders_with_revenue(self) -> DataFrame:
        """The order mart's orders without their sessions, for reports that do not need the clickstream."""
        return orders.orders_with_revenue(self.orders, self.customers, self.items)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return orders.fact_orders(self.orders, self.customers, self.items, self.fact_sessions)

    @cached_property
    def fact_orders_all_accounts(self) -> DataFrame:
        return orders.fact_orders(self.orders, self.all_customers, self.items, self.fact_sessions)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return customers.dim_customers(self.customers, self.orders, self.groups)

    @cached_property
    def dim_customers_all_accounts(self) -> DataFrame:
        return customers.dim_customers(self.customers, self.orders, self.groups, history_customers=self.all_customers)

    @cached_property
    def fact_daily_marketing(self) -> DataFrame:
        return marketing.fact_daily_marketing(self.fact_sessions, self.spend)

    def with_stored_sessions(self, stored_sessions: DataFrame) -> "MartBuilder":
        """Use an already stored session mart for the marts that read sessions."""
        self.__dict__["fact_sessions"] = stored_sessions
        return self


class _LazyRaw(dict):
    """Raw inputs read on first use, so a job scans only the tables it needs."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str):
        super().__init__()
        self._spark, self._dir, self._fmt = spark, data_dir, fmt

    def __missing__(self, name: str) -> DataFrame:
        df = read_raw(self._spark, self._dir, name, self._fmt)
        self[name] = df
        return df
