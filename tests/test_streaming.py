"""Structured Streaming jobs on a small made-up event stream, stopped halfway and resumed."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from growthlens.operators import  sessions
from growthlens.operators import orders as order_ops
from tests.conftest import ts
from tests.util import ev, events

ROWS = [
    ev("e1", ts("2024-01-01 10:00:00"), "u1", kind="page_view", source="email"),
    ev("e2", ts("2024-01-01 10:10:00"), "u1", kind="order_placed", source="direct"),
    ev("e3", ts("2024-01-03 09:00:00"), "u2", kind="page_view", source=None),
    ev("e2", ts("2024-01-01 10:10:00"), "u1", kind="order_placed", source="direct"),
    ev("e4", ts("2024-01-12 09:00:00"), "u1", kind="page_view", source="email"),
    ev("e5", ts("2024-01-09 09:00:00"), "u2", kind="order_placed", source="referral"),  # three days late
    ev("e6", None, "u3"),
]


def _write(spark, rows, folder):
    events(spark, rows).coalesce(1).write.mode("overwrite").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_few_orders_shuffle_only_sessions_at_their_hours(spark):
    users = spark.range(2000).select(F.concat(F.lit("u"), "id").alias("user_id"), F.expr("timestamp_ntz '2024-01-01 10:50:00'").alias("at"))
    stays = users.select(
        F.md5("user_id").alias("session_id"), "user_id", F.col("at").alias("session_start_at"),
        (F.col("at") + F.expr("interval 20 minutes")).alias("session_end_at"), F.lit("email").alias("traffic_source"), F.lit("tv").alias("device"),
    )
    bought = [("o1", "u1", ts("2024-01-01 11:05:00")), ("o2", "u2", ts("2024-01-01 11:15:00")), ("o3", "u3", None), ("o4", None, ts("2024-01-01 11:00:00"))]
    orders = spark.createDataFrame(bought, "order_id string, customer_unique_id string, purchase_at timestamp_ntz")
    found = order_ops.match_orders_to_sessions(orders, stays, few_orders=True)
    assert sorted(map(str, found.collect())) == sorted(map(str, order_ops.match_orders_to_sessions(orders, stays).collect()))
    assert [r.order_id for r in found.where("_s is not null").collect()] == ["o1"]
    # The filter lets a session pass by chance once in millions.
    assert order_ops.sessions_by_hour(stays, orders).count() <= 3
