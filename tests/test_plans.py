"""Plan shape: no Python evaluation, no cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import re

from growthlens.plans import jobs
from growthlens.plans.marts import MartBuilder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_have_no_python_and_no_cartesian(spark, data_root):
    m = MartBuilder.from_dir(spark, f"{data_root}/sf0.001")
    for df in (m.fact_sessions, m.fact_orders, m.dim_customers, m.fact_daily_marketing):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "CartesianProduct" not in plan


def test_session_mart_shuffles_raw_events_once(spark, data_root):
    plan = _plan(MartBuilder.from_dir(spark, f"{data_root}/sf0.001").fact_sessions)
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\d+, _bucket#", plan)) == 1


def test_scans_prune_columns_and_push_filters(spark, data_root):
    df = jobs.negative_spend_rows(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters" in plan
    ev = jobs.event_type_counts(spark, f"{data_root}/sf0.001")
    plan = _plan(ev)
    assert "ReadSchema: struct<event_type:string>" in plan
    assert "IsNotNull(event_type)" in plan


def test_session_reports_and_orders_read_their_tables_once(spark, data_root):
    d = f"{data_root}/sf0.001"
    for job in (jobs.sessions_to_purchase, jobs.session_stage_flags):
        assert _plan(job(spark, d)).count("FileScan") == 1
    assert _plan(jobs.ab_test_sequential_by_day(spark, d)).count("web_events.parquet") == 1
    for job in (jobs.channel_performance_daily, jobs.roas_by_channel, jobs.dim_channels):
        assert "web_events.parquet" not in _plan(job(spark, d))  # they read stored sessions
    for job in (jobs.customer_lifetime_value, jobs.revenue_by_state, jobs.weekly_cohort_retention):
        assert "web_events.parquet" not in _plan(job(spark, d))  # they need no sessions
    for job in (jobs.customer_360, jobs.first_touch_attribution, jobs.channel_first_touch_ltv):
        assert _plan(job(spark, d)).count("web_events.parquet") == 1
    assert _plan(MartBuilder.from_dir(spark, d).fact_orders).count("shop_orders.parquet") == 1


def test_event_numbering_scans_and_sorts_the_events_once(spark, data_root):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = jobs.tag_event_sessions(spark, f"{data_root}/sf0.001")
        df.collect()
        plan = _plan(df).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert len(re.findall(r"Sort \[[^]]*event_id", plan)) == 1
    # Besides them, only rows of one user and bucket are sorted: for their window and for the join.
    assert len(re.findall(r"Sort \[", plan)) == 3
