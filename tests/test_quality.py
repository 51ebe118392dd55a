"""Each data check catches a planted violation."""

from __future__ import annotations

import datetime

from growthlens import schemas
from growthlens.operators import quality
from tests.conftest import ts
from tests.util import ev, events


def test_unique_and_not_null(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    dup = quality.check_unique(df, "k").collect()
    assert [(r.k, r.occurrences) for r in dup] == [("a", 2)]
    assert quality.check_not_null(df, "k").count() == 2


def test_negative_spend(spark):
    rows = [(datetime.date(2024, 1, 1), "x", v, 1) for v in (-0.01, 0.0, None, -0.004)]
    got = quality.negative_spend_rows(spark.createDataFrame(rows, schemas.MARKETING_SPEND)).collect()
    assert [str(r.cost) for r in got] == ["-0.01"]


def test_one_event_conversions(spark):
    from growthlens.operators.sessions import fact_sessions

    fs = fact_sessions(events(spark, [ev("e", ts("2024-01-01 10:00:00"), "u", "r", "order_placed")]))
    assert quality.one_event_conversions(fs).count() == 1


def test_buyers_and_balance(spark):
    e = events(
        spark,
        [ev("1", ts("2024-01-01 10:00:00"), "p1", kind="order_placed", url="/checkout/success"),
         ev("2", ts("2024-01-01 10:00:00"), "p2", kind="order_placed", url="/checkout/success"),
         ev("3", ts("2024-01-01 10:00:00"), "p3", url="/home")],
    )
    orders = spark.createDataFrame([("o1", "c1", "shipped", "2024-01-01 10:00:00", None, None, None, "x")], schemas.SHOP_ORDERS)
    cust = spark.createDataFrame([("c1", "p1", "1", "a", "S"), ("c2", "p2", "1", "a", "S")], schemas.SHOP_CUSTOMERS)
    assert [r[0] for r in quality.matched_buyers(e, cust, orders).collect()] == ["p1"]
    assert [r[0] for r in quality.orphan_buyers(e, cust, orders).collect()] == ["p2"]
    for controls, passes in ((48, False), (50, True), (52, False)):
        groups = spark.createDataFrame(
            [(f"x{i}", "control" if i < controls else "test") for i in range(100)], schemas.AB_TEST_GROUPS
        )
        r = quality.verify_raw_data(e, orders, cust, groups).collect()[0]
        assert r.balance_pass is passes
        assert (r.web_buyers, r.real_buyers, r.matching_buyers, r.buyers_pass) == (2, 1, 1, False)
        assert r.conversion_rate_pct == 200.0


def test_event_rejections_reasons(spark):
    rows = [
        ev("a", None, "u"), ev("b", ts("2024-01-01 10:00:00"), None), ev("c", ts("2024-01-01 10:00:00"), "u", None),
        ev("d", ts("2024-01-01 10:00:00"), "u", kind="Page_View"),
        ev("e", ts("2024-01-01 10:00:00"), "u"), ev("e", ts("2024-01-01 10:00:00"), "u"), ev("e", ts("2024-01-01 10:00:00"), "u"),
    ]
    got = sorted((r.event_id, r.reason) for r in quality.event_rejections(events(spark, rows)).collect() if r.reason)
    assert got == [("a", "null_timestamp"), ("b", "null_user"), ("c", "null_session"), ("d", "unknown_event_type"),
                   ("e", "repeated"), ("e", "repeated")]


def test_crawlers_are_seen_in_every_hour_and_never_order(spark):
    def day(user, hours, kind="page_view"):
        times = [datetime.datetime(2024, 3, 1 + h % 3, h, 30) for h in hours]
        return [ev(f"{user}{h}", t, user, kind=kind if h == 5 else "page_view") for h, t in zip(hours, times)]

    rows = day("bot", range(24)) + day("sleeper", range(23)) + day("buyer", range(24), "order_placed") + day("odd", range(24), None)
    assert sorted(r.user_id for r in quality.crawlers(events(spark, rows)).collect()) == ["bot", "odd"]


def test_a_session_gives_its_only_user_to_events_without_one(spark):
    t = datetime.datetime(2024, 3, 1)
    rows = [
        ev("a", t, "u1", "one"), ev("b", None, None, "one"), ev("b", None, None, "one"),
        ev("c", t, "u1", "two"), ev("d", t, "U1", "two"), ev("e", t, None, "two"),
        ev("f", t, None, None), ev("g", t, "u3", None), ev("h", t, None, "nobody"),
    ]
    got = {r.event_id: (r.user_id, r.recovered) for r in quality.recover_users(events(spark, rows)).collect()}
    assert got == {
        "a": ("u1", False), "b": ("u1", True), "c": ("u1", False), "d": ("U1", False), "e": (None, False),
        "f": (None, False), "g": ("u3", False), "h": (None, False),
    }
    assert quality.recover_users(events(spark, rows)).count() == 8
