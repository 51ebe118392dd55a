"""Every batch job against its plain DuckDB statement, at sf0.01 and on the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from growthlens.plans import duckdb_sql as sql
from growthlens.plans import jobs
from growthlens.testing import diff_rows, duckdb_connection

CASES = {
    "build_star_schema": (jobs.build_star_schema, sql.STAR_SCHEMA_ROW_COUNTS_SQL),
    "export_marts_csv": (jobs.export_marts_csv, sql.EXPORT_MARTS_CSV_SQL),
    "build_fact_sessions": (jobs.build_fact_sessions, sql.FACT_SESSIONS_SQL),
    "build_fact_sessions_source_mode": (jobs.build_fact_sessions_source_mode, sql.FACT_SESSIONS_SOURCE_MODE_SQL),
    "build_fact_orders": (jobs.build_fact_orders, sql.FACT_ORDERS_SQL),
    "build_fact_orders_all_accounts": (jobs.build_fact_orders_all_accounts, sql.FACT_ORDERS_ALL_ACCOUNTS_SQL),
    "build_dim_customers": (jobs.build_dim_customers, sql.DIM_CUSTOMERS_SQL),
    "build_dim_customers_all_accounts": (jobs.build_dim_customers_all_accounts, sql.DIM_CUSTOMERS_ALL_ACCOUNTS_SQL),
    "build_fact_daily_marketing": (jobs.build_fact_daily_marketing, sql.FACT_DAILY_MARKETING_SQL),
    "ab_test_significance": (jobs.ab_test_significance, sql.AB_TEST_SIGNIFICANCE_SQL),
    "ab_test_by_device": (jobs.ab_test_by_device, sql.AB_TEST_BY_DEVICE_SQL),
    "conversion_lift": (jobs.conversion_lift, sql.CONVERSION_LIFT_SQL),
    "channel_cac_ranking": (jobs.channel_cac_ranking, sql.CHANNEL_CAC_RANKING_SQL),
    "verify_raw_data": (jobs.verify_raw_data, sql.VERIFY_RAW_DATA_SQL),
    "estimate_marketing_spend": (jobs.estimate_marketing_spend, sql.ESTIMATE_MARKETING_SPEND_SQL),
    "assign_ab_groups": (jobs.assign_ab_groups, sql.ASSIGN_AB_GROUPS_SQL),
    "validate_web_events": (jobs.validate_web_events, sql.VALIDATE_WEB_EVENTS_SQL),
    "recover_event_users": (jobs.recover_event_users, sql.RECOVER_EVENT_USERS_SQL),
    "screen_crawler_traffic": (jobs.screen_crawler_traffic, sql.SCREEN_CRAWLER_TRAFFIC_SQL),
    "channel_payback": (jobs.channel_payback, sql.CHANNEL_PAYBACK_SQL),
    "stage_shop_orders": (jobs.stage_shop_orders, sql.STAGE_SHOP_ORDERS_SQL),
    "sort_web_events": (jobs.sort_web_events, sql.SORT_WEB_EVENTS_SQL),
    "tag_event_sessions": (jobs.tag_event_sessions, sql.TAG_EVENT_SESSIONS_SQL),
    "events_with_session_first_touch": (jobs.events_with_session_first_touch, sql.EVENTS_WITH_SESSION_FIRST_TOUCH_SQL),
    "session_stage_flags": (jobs.session_stage_flags, sql.SESSION_STAGE_FLAGS_SQL),
    "orders_with_customers": (jobs.orders_with_customers, sql.ORDERS_WITH_CUSTOMERS_SQL),
    "event_type_counts": (jobs.event_type_counts, sql.EVENT_TYPE_COUNTS_SQL),
    "ab_group_shares": (jobs.ab_group_shares, sql.AB_GROUP_SHARES_SQL),
    "matched_buyers": (jobs.matched_buyers, sql.MATCHED_BUYERS_SQL),
    "orphan_buyers": (jobs.orphan_buyers, sql.ORPHAN_BUYERS_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, sql.DUPLICATE_KEY_REPORT_SQL),
    "negative_spend_rows": (jobs.negative_spend_rows, sql.NEGATIVE_SPEND_ROWS_SQL),
    "null_count_report": (jobs.null_count_report, sql.NULL_COUNT_REPORT_SQL),
    "one_event_conversions": (jobs.one_event_conversions, sql.ONE_EVENT_CONVERSIONS_SQL),
    "daily_channel_sessions": (jobs.daily_channel_sessions, sql.DAILY_CHANNEL_SESSIONS_SQL),
    "first_touch_attribution": (jobs.first_touch_attribution, sql.FIRST_TOUCH_ATTRIBUTION_SQL),
    "last_touch_attribution": (jobs.last_touch_attribution, sql.LAST_TOUCH_ATTRIBUTION_SQL),
    "revenue_by_source": (jobs.revenue_by_source, sql.REVENUE_BY_SOURCE_SQL),
    "roas_by_channel": (jobs.roas_by_channel, sql.ROAS_BY_CHANNEL_SQL),
    "funnel_dropoff": (jobs.funnel_dropoff, sql.FUNNEL_DROPOFF_SQL),
    "funnel_by_channel_device": (jobs.funnel_by_channel_device, sql.FUNNEL_BY_CHANNEL_DEVICE_SQL),
    "channel_first_touch_ltv": (jobs.channel_first_touch_ltv, sql.CHANNEL_FIRST_TOUCH_LTV_SQL),
    "weekly_cohort_retention": (jobs.weekly_cohort_retention, sql.WEEKLY_COHORT_RETENTION_SQL),
    "ab_test_sequential_by_day": (jobs.ab_test_sequential_by_day, sql.AB_TEST_SEQUENTIAL_BY_DAY_SQL),
    "sessions_to_purchase": (jobs.sessions_to_purchase, sql.SESSIONS_TO_PURCHASE_SQL),
    "dim_channels": (jobs.dim_channels, sql.DIM_CHANNELS_SQL),
    "revenue_by_state": (jobs.revenue_by_state, sql.REVENUE_BY_STATE_SQL),
    "engagement_profile": (jobs.engagement_profile, sql.ENGAGEMENT_PROFILE_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value, sql.CUSTOMER_LIFETIME_VALUE_SQL),
    "bounce_rate_by_channel": (jobs.bounce_rate_by_channel, sql.BOUNCE_RATE_BY_CHANNEL_SQL),
    "channel_performance_daily": (jobs.channel_performance_daily, sql.CHANNEL_PERFORMANCE_DAILY_SQL),
    "customer_360": (jobs.customer_360, sql.CUSTOMER_360_SQL),
    "segment_summary": (jobs.segment_summary, sql.SEGMENT_SUMMARY_SQL),
    "monthly_channel_cac": (jobs.monthly_channel_cac, sql.MONTHLY_CHANNEL_CAC_SQL),
    "conversion_rate_by_channel_device": (jobs.conversion_rate_by_channel_device, sql.CONVERSION_RATE_BY_CHANNEL_DEVICE_SQL),
    "spend_session_reconciliation": (jobs.spend_session_reconciliation, sql.SPEND_SESSION_RECONCILIATION_SQL),
    "daily_revenue": (jobs.daily_revenue, sql.DAILY_REVENUE_SQL),
    "shared_raw_sessions": (jobs.shared_raw_sessions, sql.SHARED_RAW_SESSIONS_SQL),
    "attribution_coverage_monthly": (jobs.attribution_coverage_monthly, sql.ATTRIBUTION_COVERAGE_MONTHLY_SQL),
    "build_customer_timeline": (jobs.build_customer_timeline, sql.CUSTOMER_TIMELINE_SQL),
    "publish_staging_layer": (jobs.publish_staging_layer, sql.STAGING_DICTIONARY_SQL),
    "segment_migration_monthly": (jobs.segment_migration_monthly, sql.SEGMENT_MIGRATION_SQL),
    "experiment_power": (jobs.experiment_power, sql.EXPERIMENT_POWER_SQL),
    "ab_test_revenue": (jobs.ab_test_revenue, sql.AB_TEST_REVENUE_SQL),
    "session_page_flow": (jobs.session_page_flow, sql.SESSION_PAGE_FLOW_SQL),
    "delivery_performance_by_state": (jobs.delivery_performance_by_state, sql.DELIVERY_PERFORMANCE_SQL),
    "attribution_comparison": (jobs.attribution_comparison, sql.ATTRIBUTION_COMPARISON_SQL),
}

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duckdb_connection(_dir(data_root, d)) for d in DATASETS if os.path.isdir(_dir(data_root, d))}


def _dir(root: str, name: str) -> str:
    return f"{root}/{name}"


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, connections, dataset, name):
    if dataset not in connections:
        pytest.skip(f"no {dataset} data")
    job, statement = CASES[name]
    got = job(spark, _dir(data_root, dataset)).collect()
    want = connections[dataset].sql(statement).fetchall()
    assert not diff_rows(got, want), diff_rows(got, want)
