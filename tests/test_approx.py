"""Approximate dashboards stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from growthlens.operators import approx
from growthlens.plans.marts import MartBuilder
from growthlens.sources.raw import read_raw
from tests.util import events


def test_distinct_counts_within_five_percent(spark, data_root):
    events = read_raw(spark, f"{data_root}/sf0.01", "web_events")
    exact = {
        (r.date, r.source): r.n
        for r in events.where("timestamp is not null and user_id is not null")
        .groupBy(F.col("timestamp").cast("date").alias("date"), "source")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    got = {(r.date, r.source): r.visitors for r in approx.approx_daily_unique_visitors(events).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact_s = {
        (r.date, r.source): r.n
        for r in events.where("timestamp is not null and source is not null and session_id is not null")
        .groupBy(F.col("timestamp").cast("date").alias("date"), "source")
        .agg(F.count_distinct("session_id").alias("n"))
        .collect()
    }
    got_s = {(r.date, r.source): r.sessions for r in approx.approx_daily_distinct_sessions(events).collect()}
    assert got_s.keys() == exact_s.keys()
    assert all(abs(got_s[k] - exact_s[k]) <= 0.05 * exact_s[k] for k in exact_s)


def test_quantiles_are_actual_values_near_their_rank(spark, data_root):
    fs = MartBuilder.from_dir(spark, f"{data_root}/sf0.01").fact_sessions
    durations = {}
    for r in fs.select("traffic_source", "duration_seconds").collect():
        durations.setdefault(r.traffic_source, []).append(r.duration_seconds)
    for r in approx.approx_session_duration_quantiles(fs).collect():
        values = sorted(durations[r.traffic_source])
        n = len(values)
        assert r.sessions == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "not an actual duration"
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)
