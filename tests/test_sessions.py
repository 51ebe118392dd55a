"""Gap sessions and raw-id sessions on hand-written events, and against a brute-force formulation."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from growthlens.operators import sessions
from growthlens.functions.keys import surrogate_key
from tests.conftest import ts
from tests.util import as_dicts, ev, events

# Made-up clickstream covering the minute-boundary rule, ties, NULL first touch and an unknown type.
EDGE_ROWS = [
    ev("e1", ts("2024-01-01 10:00:00"), "u1", "r1", "page_view", "email"),
    ev("e2", ts("2024-01-01 10:30:59"), "u1", "r1", "add_to_cart", "direct"),
    ev("e3", ts("2024-01-01 11:01:00"), "u1", "r1", "checkout_start", "paid_search"),
    ev("e4", ts("2024-01-01 11:05:00"), "u1", "r1", "order_placed", "direct"),
    ev("e5", ts("2024-01-01 23:50:00"), "u2", "r2", "page_view", None),
    ev("e6", ts("2024-01-01 23:50:00"), "u2", "r2", "page_view", "email"),
    ev("e7", ts("2024-01-02 00:10:00"), "u2", "r2", "other", "email"),
    ev("e8", ts("2024-01-02 09:00:00"), "u3", "r3", "order_placed", "referral"),
    # a resent copy, a NULL user and a NULL time: counted once, left out, left out
    ev("e8", ts("2024-01-02 09:00:00"), "u3", "r3", "order_placed", "referral"),
    ev("e9", ts("2024-01-02 09:00:00"), None, "r9"),
    ev("e10", None, "u3", "r3"),
]


def _sid(user, n):
    import hashlib

    return hashlib.md5(f"{user}-{n}".encode()).hexdigest()


def test_gap_sessions_edge_cases(spark):
    fs = as_dicts(sessions.fact_sessions(events(spark, EDGE_ROWS)), "session_id")
    assert set(fs) == {_sid("u1", 1), _sid("u1", 2), _sid("u2", 1), _sid("u3", 1)}
    s = fs[_sid("u1", 1)]
    assert (s["events_count"], s["duration_seconds"], s["traffic_source"], s["is_converted"]) == (2, 1859, "email", 0)
    s = fs[_sid("u1", 2)]
    assert (s["events_count"], s["duration_seconds"], s["traffic_source"], s["is_converted"]) == (2, 240, "paid_search", 1)
    assert s["checkouts"] == 1
    s = fs[_sid("u2", 1)]
    assert (s["events_count"], s["duration_seconds"], s["traffic_source"], s["page_views"]) == (3, 1200, None, 2)
    s = fs[_sid("u3", 1)]
    assert (s["events_count"], s["duration_seconds"], s["is_converted"]) == (1, 0, 1)


def test_minute_truncation_boundaries(spark):
    rows = [
        ev("a1", ts("2024-01-01 10:00:59"), "u"),
        ev("a2", ts("2024-01-01 10:31:00"), "u"),  # 31 minute boundaries: splits although only 30m01s later
        ev("a3", ts("2024-01-01 11:01:00.999"), "u"),  # 30 boundaries: stays
    ]
    tagged = as_dicts(sessions.tag_sessions(events(spark, rows)), "event_id")
    assert [tagged[k]["session_index"] for k in ("a1", "a2", "a3")] == [1, 2, 2]
    assert [tagged[k]["minutes_since_previous"] for k in ("a1", "a2", "a3")] == [None, 31, 30]


def test_source_mode_keeps_raw_ids(spark):
    fs = sessions.fact_sessions_from_raw_ids(events(spark, EDGE_ROWS))
    d = {(r.session_id, r.user_id): r for r in fs.collect()}
    assert set(d) == {("r1", "u1"), ("r2", "u2"), ("r3", "u3")}
    r1 = d[("r1", "u1")]
    assert (r1.events_count, r1.duration_seconds, r1.is_converted, r1.traffic_source) == (4, 3900, 1, "email")


def test_shared_raw_id_gives_one_row_per_user(spark):
    rows = [ev("x1", ts("2024-01-01 10:00:00"), "u1", "shared"), ev("x2", ts("2024-01-01 10:05:00"), "u2", "shared")]
    assert sessions.fact_sessions_from_raw_ids(events(spark, rows)).count() == 2


def _brute_force(rows, gap=30):
    """Plain Python sessionization: per user, sort by (time, id), split on minute gaps over ``gap``."""
    seen = {}
    for r in rows:
        if r[1] is not None and r[2] is not None:
            seen.setdefault(r[0], r)
    by_user = {}
    for r in seen.values():
        by_user.setdefault(r[2], []).append(r)
    out = {}
    for user, evs in by_user.items():
        evs.sort(key=lambda r: (r[1], r[0]))
        idx, prev, first = 0, None, None
        for r in evs:
            m = int((r[1] - datetime.datetime(1970, 1, 1)).total_seconds() // 60)
            if prev is None or m - prev > gap:
                idx += 1
                first = (r[6], r[7])
            out[r[0]] = (idx, first)
            prev = m
    return out


def test_bucketed_tagging_matches_brute_force(spark):
    rng = random.Random(7)
    base = datetime.datetime(2024, 3, 1)
    rows = []
    for i in range(600):
        user = rng.choice(["hot"] * 6 + ["u1", "u2", "u3", None])
        t = base + datetime.timedelta(seconds=rng.randrange(0, 3 * 86400)) if rng.random() > 0.02 else None
        src = rng.choice(["email", "direct", None])
        rows.append(ev(f"e{i:04d}", t, user, "r", "page_view", src, rng.choice(["mobile", None])))
    rows += rows[:20]  # resent copies
    expected = _brute_force(rows)
    df = events(spark, rows)
    for bucket in (1, 7, 60, 1440):
        got = {
            r.event_id: (r.session_index, (r.first_source, r.first_device))
            for r in sessions.tag_sessions(df, bucket_minutes=bucket).collect()
        }
        assert got == expected, f"bucket {bucket}"
    tags = [tuple(r) for r in sessions.event_session_tags(sessions.tag_sessions(df)).collect()]
    for bucket, gap in ((1, 30), (7, 30), (60, 30), (64, 5), (60, 5)):
        got = [tuple(r) for r in sessions.event_session_tags(sessions.number_events(df, gap, bucket)).collect()]
        want = tags if gap == 30 else [tuple(r) for r in sessions.event_session_tags(sessions.tag_sessions(df, gap)).collect()]
        assert sorted(got) == sorted(want), f"gap {gap}, bucket {bucket}"


def test_session_ids_are_hash_of_user_and_number(spark):
    df = sessions.tag_sessions(events(spark, EDGE_ROWS))
    bad = df.where(F.col("session_id") != surrogate_key("user_id", "session_index"))
    assert bad.count() == 0


def test_stage_flags(spark):
    flags = as_dicts(sessions.session_stage_flags(sessions.numbered_sessions(events(spark, EDGE_ROWS))), "session_id")
    f = flags[_sid("u1", 2)]
    assert (f["has_cart"], f["has_checkout"], f["has_purchase"], f["orders"]) == (0, 1, 1, 1)


def test_gaps_ignore_the_session_time_zone(spark):
    # 02:46 on 2017-03-12 does not exist in New York (the test session zone); zoneless times must not move.
    rows = [ev("d1", ts("2017-03-11 02:45:08"), "u"), ev("d2", ts("2017-03-12 02:46:08"), "u"), ev("d3", ts("2017-03-12 03:10:00"), "u")]
    tagged = as_dicts(sessions.tag_sessions(events(spark, rows)), "event_id")
    assert tagged["d2"]["minutes_since_previous"] == 1441
    assert tagged["d3"]["minutes_since_previous"] == 24
    assert tagged["d3"]["session_index"] == 2


def test_session_mart_from_pieces_matches_tagged_events(spark):
    import random as _r

    rng = _r.Random(3)
    base = datetime.datetime(2024, 5, 1)
    rows = [
        ev(f"q{i:04d}", base + datetime.timedelta(seconds=rng.randrange(0, 2 * 86400)), rng.choice(["hot", "hot", "a", "b"]),
           "r", rng.choice(["page_view", "order_placed", "add_to_cart", "x"]), rng.choice(["email", None]), rng.choice(["m", None]))
        for i in range(500)
    ]
    df = events(spark, rows)
    for bucket in (1, 15, 60):
        direct = {tuple(r) for r in sessions.fact_sessions(df, bucket_minutes=bucket).collect()}
        via_events = {
            tuple(r)
            for r in sessions.summarize_gap_sessions(sessions.tag_sessions(df, bucket_minutes=bucket))
            .select(*sessions.SESSION_COLUMNS)
            .collect()
        }
        assert direct == via_events
