"""Journeys on small hand-written rows: page flow, channel credit, timelines of busy visitors, segment moves."""

from __future__ import annotations

import datetime

import pytest

from growthlens.operators import experiments, journeys
from tests.conftest import ts
from tests.util import as_dicts, ev, events


def test_page_flow_across_hours_and_pauses(spark):
    rows = [
        ev("a", ts("2024-01-01 10:50:00"), "u", url="/home?x=1"),
        ev("b", ts("2024-01-01 11:05:00"), "u", url="/product/7"),  # same session, next hour
        ev("b", ts("2024-01-01 11:05:00"), "u", url="/product/7"),  # resent
        ev("c", ts("2024-01-01 11:50:00"), "u", url="/product/8"),  # after a pause
        ev("d", ts("2024-01-01 11:51:00"), "u", url="/product/9"),
    ]
    got = {(r.from_page, r.to_page): (r.transitions, r.share) for r in journeys.session_page_flow(events(spark, rows)).collect()}
    assert got == {
        (None, "/home"): (1, 0.5),
        (None, "/product"): (1, 0.5),
        ("/home", "/product"): (1, 1.0),
        ("/product", "/product"): (1, pytest.approx(1 / 3)),
        ("/product", None): (2, pytest.approx(2 / 3)),
    }


SESSIONS = "user_id string, session_index long, traffic_source string, is_converted int"


def test_markov_credit_by_hand(spark):
    # u1: a then b, converts.  u2: a, lost.  u3: b converts, then b again, lost.
    rows = [("u1", 1, "a", 0), ("u1", 2, "b", 1), ("u2", 1, "a", 0), ("u3", 1, "b", 1), ("u3", 2, "b", 0)]
    got = as_dicts(journeys.markov_attribution(spark.createDataFrame(rows, SESSIONS)), "channel")
    # From b 2 of 3 convert, from a half go on to b: P = 1/2 * 1/3 + 1/2 * 2/3 = 1/2, and without a 1/3.
    assert got["a"]["removal_effect"] == pytest.approx(1 / 3)
    assert got["b"]["removal_effect"] == pytest.approx(1.0)
    assert got["a"]["attributed_conversions"] == pytest.approx(0.5)
    assert got["b"]["attributed_conversions"] == pytest.approx(1.5)
    assert (got["a"]["sessions"], got["b"]["sessions"], got["b"]["conversions"]) == (2, 3, 2)


def test_markov_credit_with_loops_equals_removal(spark):
    """Against removing each channel and following the chain step by step."""
    paths = ["aab+", "abcab-", "ca+", None, "bbbc-", "cab+b-", "ac-"]
    rows = []
    for u, path in enumerate(p for p in paths if p):
        i = 0
        for step in path:
            if step in "+-":
                rows[-1] = (*rows[-1][:3], int(step == "+"))
            else:
                i += 1
                rows.append((f"u{u}", i, step, 0))
    counts: dict = {}
    for (u, _, c, won), nxt, prev in zip(rows, [*rows[1:], None], [None, *rows[:-1]]):
        starts = prev is None or prev[0] != u or prev[3]
        if starts:
            counts.setdefault("start", []).append(c)
        counts.setdefault(c, []).append("+" if won else nxt[2] if nxt and nxt[0] == u else "-")

    def conversion(removed=None) -> float:
        at, won = {"start": 1.0}, 0.0
        for _ in range(500):
            moved: dict = {}
            for place, p in at.items():
                for to in counts[place]:
                    moved[to] = moved.get(to, 0.0) + p / len(counts[place])
            won += moved.pop("+", 0.0)
            moved.pop("-", None)
            moved.pop(removed, None)
            at = moved
        return won

    got = as_dicts(journeys.markov_attribution(spark.createDataFrame(rows, SESSIONS)), "channel")
    for c in "abc":
        assert got[c]["removal_effect"] == pytest.approx(1 - conversion(c) / conversion(), abs=1e-9)
    assert sum(g["attributed_conversions"] for g in got.values()) == pytest.approx(3)


def test_markov_without_conversions_or_sessions(spark):
    got = journeys.markov_attribution(spark.createDataFrame([("u", 1, None, 0)], SESSIONS)).collect()
    assert [tuple(r) for r in got] == [("Direct/Unknown", 1, 0, 0.0, 0.0)]
    assert journeys.markov_attribution(spark.createDataFrame([], SESSIONS)).count() == 0


def test_timeline_numbers_run_over_hours(spark):
    start = ts("2024-01-01 00:00:00")
    rows = [ev(f"e{i:03}", start + datetime.timedelta(minutes=7 * i), "u") for i in range(60)]
    orders = spark.createDataFrame(
        [("o", "c", ts("2024-01-01 00:08:00"), None, None, ts("2024-01-02 00:00:00")), ("x", "unknown", start, None, None, None)],
        "order_id string, customer_id string, purchase_at timestamp_ntz, approved_at timestamp_ntz, "
        "delivered_carrier_at timestamp_ntz, delivered_customer_at timestamp_ntz",
    )
    customers = spark.createDataFrame([("c", "u")], "customer_id string, customer_unique_id string")
    got = journeys.customer_timeline(events(spark, rows + rows[:5]), orders, customers).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 63))
    assert [r.reference_id for r in got[:4]] == ["e000", "e001", "o", "e002"]
    assert (got[-1].activity, got[-1].reference_id) == ("delivered", "o")


def test_required_sessions(spark):
    summary = spark.createDataFrame([("control", 1000, 0.1)], "ab_group string, visitors long, conversion_rate double")
    assert experiments.required_sessions(summary, 0.03).first().sessions_per_arm == 1774
    assert experiments.required_sessions(summary).first().sessions_per_arm == 89865
    assert experiments.required_sessions(summary, 0.95).first().sessions_per_arm is None


def test_revenue_test_by_hand(spark):
    arms = spark.createDataFrame(
        [("a", "control"), ("b", "control"), ("c", "test"), ("d", "test")], "customer_unique_id string, ab_group string"
    )
    orders = spark.createDataFrame([("a", 2.0), ("c", 3.0), ("c", 3.0), ("d", 2.0)], "customer_unique_id string, revenue double")
    r = experiments.revenue_test(arms, orders).first()
    # Means 1 and 4, variances 2 and 8.
    assert (r.difference, r.std_error) == (3.0, pytest.approx(5**0.5))
    assert experiments.revenue_test(arms.where("ab_group = 'test'"), orders).count() == 0
    alone = experiments.revenue_test(arms.where("customer_unique_id <> 'b'"), orders).first()
    assert alone.std_error is None and alone.p_value is None and alone.significant is False
