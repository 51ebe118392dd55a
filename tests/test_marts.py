"""Order attribution, the customer dimension and daily marketing on hand-written rows."""

from __future__ import annotations

import decimal

from growthlens import schemas
from growthlens.functions.rules import customer_segment
from growthlens.operators import customers, marketing, orders, sessions, staging
from tests.conftest import ts
from tests.util import ev, events

D = decimal.Decimal


def _inputs(spark, purchase_times, statuses=None, extra_customers=()):
    o = [
        (f"o{i}", "c1", (statuses or {}).get(i, "delivered"), t, None, None, None, "2024-02-01 00:00:00")
        for i, t in enumerate(purchase_times)
    ]
    c = [("c1", "u1", "01000", "city", "S1")] + list(extra_customers)
    items = [("o0", 1, "p", "s", 10.10, 5.0), ("o0", 2, "p", "s", 20.20, 5.0), ("o0", 2, "p", "s", 20.20, 5.0)]
    return (
        staging.stage_orders(spark.createDataFrame(o, schemas.SHOP_ORDERS)),
        spark.createDataFrame(c, schemas.SHOP_CUSTOMERS),
        staging.stage_items(spark.createDataFrame(items, schemas.ORDER_ITEMS)),
    )


SESSION_ROWS = [
    ev("e1", ts("2024-01-01 10:00:00"), "u1", "r1", "page_view", "email"),
    ev("e2", ts("2024-01-01 10:30:59"), "u1", "r1", "add_to_cart", "direct"),
    ev("e3", ts("2024-01-01 11:01:00"), "u1", "r1", "checkout_start", "paid_search"),
    ev("e4", ts("2024-01-01 11:05:00"), "u1", "r1", "order_placed", "direct"),
]


def _fact_orders(spark, purchase_times, **kw):
    o, c, i = _inputs(spark, purchase_times, **kw)
    fs = sessions.fact_sessions(events(spark, SESSION_ROWS))
    return {r.order_id: r for r in orders.fact_orders(o, staging.stage_customers(c), i, fs).collect()}


def test_session_match_both_ends_inclusive_and_revenue(spark):
    got = _fact_orders(spark, ["2024-01-01 11:01:00", "2024-01-01 11:05:00", "2024-01-01 11:05:01", "2024-01-01 10:45:00"])
    assert got["o0"].traffic_source == "paid_search" and got["o0"].revenue == D("30.30")
    assert got["o1"].traffic_source == "paid_search" and got["o1"].revenue == D("0.00")
    assert got["o2"].session_id is None and got["o2"].traffic_source == "Direct/Unknown" and got["o2"].device == "Unknown"
    # 10:45 falls in the gap between the two sessions: no containing session
    assert got["o3"].session_id is None


def test_only_delivered_exact_status(spark):
    got = _fact_orders(spark, ["2024-01-01 11:01:00"] * 3, statuses={1: "Delivered", 2: "delivered "})
    assert set(got) == {"o0"}


def test_other_accounts_dropped_by_default_kept_with_all_accounts(spark):
    o = staging.stage_orders(
        spark.createDataFrame(
            [("o1", "c1", "delivered", "2024-01-01 12:00:00", None, None, None, "x"),
             ("o2", "c2", "delivered", "2024-01-02 12:00:00", None, None, None, "x")],
            schemas.SHOP_ORDERS,
        )
    )
    c = spark.createDataFrame([("c1", "u1", "1", "a", "S"), ("c2", "u1", "1", "a", "S")], schemas.SHOP_CUSTOMERS)
    i = staging.stage_items(spark.createDataFrame([], schemas.ORDER_ITEMS))
    fs = sessions.fact_sessions(events(spark, SESSION_ROWS))
    kept = orders.fact_orders(o, staging.stage_customers(c), i, fs)
    assert [r.order_id for r in kept.collect()] == ["o2"]  # c2 is the greatest account id
    every = orders.fact_orders(o, staging.stage_customers_all(c), i, fs)
    assert sorted(r.order_id for r in every.collect()) == ["o1", "o2"]
    groups = staging.stage_ab_groups(spark.createDataFrame([], schemas.AB_TEST_GROUPS))
    dim = customers.dim_customers(staging.stage_customers(c), o, groups).collect()[0]
    assert (dim.total_orders, dim.ab_group, dim.customer_id) == (1, "control", "c2")
    dim_all = customers.dim_customers(staging.stage_customers(c), o, groups, staging.stage_customers_all(c)).collect()[0]
    assert dim_all.total_orders == 2


def test_snapshot_uses_orders_of_any_status(spark):
    o = staging.stage_orders(
        spark.createDataFrame(
            [("o1", "c1", "delivered", "2024-01-01 23:59:00", None, None, None, "x"),
             ("o2", "c9", "shipped", "2024-01-02 00:01:00", None, None, None, "x")],
            schemas.SHOP_ORDERS,
        )
    )
    c = spark.createDataFrame([("c1", "u1", "1", "a", "S")], schemas.SHOP_CUSTOMERS)
    g = staging.stage_ab_groups(spark.createDataFrame([("u1", "test"), ("u1", "test")], schemas.AB_TEST_GROUPS))
    dim = customers.dim_customers(staging.stage_customers(c), o, g).collect()[0]
    assert (dim.recency_days, dim.customer_segment, dim.ab_group) == (1, "Active", "test")


def test_segments(spark):
    cases = [(90, 3, "VIP"), (91, 3, "Active"), (90, 2, "Active"), (180, 1, "Active"), (181, 5, "Churned"), (None, None, "Churned")]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "r long, n long")
    got = [r[0] for r in df.select(customer_segment("r", "n")).collect()]
    assert got == [c for _, _, c in cases]


def test_daily_marketing_outer_join_and_cac(spark):
    rows = [
        ev("a", ts("2024-01-01 10:00:00"), "u1", "r", "order_placed", "paid_search"),
        ev("b", ts("2024-01-01 10:01:00"), "u1", "r", "order_placed", "paid_search"),
        ev("c", ts("2024-01-01 12:00:00"), "u2", "r", "order_placed", "paid_search"),
        ev("d", ts("2024-01-01 14:00:00"), "u3", "r", "order_placed", "paid_search"),
        ev("e", ts("2024-01-01 16:00:00"), "u4", "r", "order_placed", "paid_search"),
        ev("f", ts("2024-01-02 10:00:00"), "u5", "r", "page_view", "email"),
    ]
    fs = sessions.fact_sessions(events(spark, rows))
    import datetime

    spend = staging.stage_spend(
        spark.createDataFrame(
            [(datetime.date(2024, 1, 1), "paid_search", 10.0, 7), (datetime.date(2024, 1, 3), "social_facebook", 5.0, 2)],
            schemas.MARKETING_SPEND,
        )
    )
    got = {(r.date.isoformat(), r.channel): r for r in marketing.fact_daily_marketing(fs, spend).collect()}
    assert got[("2024-01-01", "paid_search")].calculated_cac == 2.5
    assert got[("2024-01-01", "paid_search")].attribution_conversions == 4
    assert got[("2024-01-02", "email")].cost == D("0.00") and got[("2024-01-02", "email")].calculated_cac == 0.0
    assert got[("2024-01-03", "social_facebook")].attribution_sessions == 0


def test_estimated_spend_is_exact_in_cents(spark):
    rows = [ev(f"p{i}", ts("2024-01-01 10:00:00"), f"u{i}", f"s{i}", "page_view", "paid_search") for i in range(3)]
    rows += [ev(f"x{i}", ts("2024-01-01 10:00:00"), f"v{i}", f"t{i}", "page_view", "Paid_search") for i in range(3)]
    got = {r.source: r for r in marketing.estimate_spend(events(spark, rows)).collect()}
    assert got["paid_search"].cost == D("3.60") and got["Paid_search"].cost == D("0.00")


def test_small_building_blocks(spark):
    from growthlens.functions.timeexpr import day_gap
    from growthlens.operators.sessions import build_sessions

    df = spark.createDataFrame([(ts("2024-01-01 23:59:00"), ts("2024-01-02 00:01:00"))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(day_gap("a", "b")).first()[0] == 1
    e = events(spark, SESSION_ROWS)
    assert build_sessions(e, "gap").count() == 2 and build_sessions(e, "source").count() == 1
    staged = staging.stage_events(e)
    assert staged.columns == [
        "event_id", "customer_unique_id", "session_id", "event_type", "page_url", "traffic_source", "device", "event_at"
    ]
    assert staging.filter_events(e, event_type="order_placed").count() == 1
    filled = staging.fill_defaults(spark.createDataFrame([(None, 1)], "s string, n int"), {"s": "Direct/Unknown"})
    assert filled.first()[0] == "Direct/Unknown"


def test_funnel_by_channel_device_steps(spark):
    from growthlens.operators.analytics import funnel_by_channel_device

    rows = [("a", "email", "m", 1, 1, 1, 1), ("b", "email", "m", 1, 1, 0, 0), ("c", "email", "m", 1, 0, 1, 1), ("d", None, "m", 0, 1, 1, 1)]
    df = spark.createDataFrame(rows, "session_id string, traffic_source string, device string, page_views long, add_to_carts long, checkouts long, is_converted int")
    got = {(r.traffic_source, r.step): (r.sessions, r.dropoff) for r in funnel_by_channel_device(df).collect()}
    assert got[("email", 1)] == (3, None) and got[("email", 2)][0] == 2 and got[("email", 3)] == (1, 0.5)
    assert got[(None, 1)] == (0, None) and got[(None, 2)] == (0, None)


def test_weekly_cohort_retention(spark):
    from growthlens.operators.analytics import weekly_cohort_retention

    # 2024-01-01 is a Monday; p1 buys in weeks 0 and 2 (twice in week 2), p2 only in week 0 (on Sunday).
    rows = [("p1", ts("2024-01-02 10:00:00")), ("p1", ts("2024-01-15 10:00:00")), ("p1", ts("2024-01-20 10:00:00")),
            ("p2", ts("2024-01-07 23:00:00"))]
    df = spark.createDataFrame(rows, "customer_unique_id string, purchase_at timestamp_ntz")
    got = {(r.cohort_week.isoformat(), r.week_offset): (r.cohort_buyers, r.active_buyers, r.retention)
           for r in weekly_cohort_retention(df).collect()}
    assert got == {("2024-01-01", 0): (2, 2, 1.0), ("2024-01-01", 2): (2, 1, 0.5)}


def test_marts_do_not_depend_on_bucket_size(spark, data_root):
    from growthlens.plans.marts import MartBuilder

    def rows(bucket):
        m = MartBuilder.from_dir(spark, f"{data_root}/sf0.001")
        m.bucket_minutes = bucket
        return sorted(tuple(r) for r in m.fact_orders.collect()), sorted(tuple(r) for r in m.fact_sessions.collect())

    assert rows(60) == rows(15) == rows(45)
