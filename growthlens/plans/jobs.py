"""Runnable jobs: each takes a Spark session and the folder holding the raw inputs.

Every job reads the raw tables of ``data_dir`` (``<name>.parquet``), composes
the operators and returns a DataFrame.  Jobs that build a mart also store it as
a catalog table (see ``growthlens.sources.tables``) and run its data tests,
storing failing rows in a ``<mart>_test_failures`` table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.operators import (
    analytics,
    approx,
    customers,
    experiments,
    journeys,
    marketing,
    orders,
    quality,
    sessions,
    staging,
)
from growthlens.plans.checks import run_data_tests
from growthlens.plans.marts import MartBuilder
from growthlens.sources.raw import read_raw, read_raw_tables
from growthlens.sources.tables import publish_view, save_table, save_tables


def _marts(spark: SparkSession, data_dir: str) -> MartBuilder:
    return MartBuilder.from_dir(spark, data_dir)


def _with_sessions_stored(spark: SparkSession, data_dir: str) -> MartBuilder:
    """The marts for a report on orders and daily marketing: both read sessions, which are cut and stored once."""
    m = _marts(spark, data_dir)
    return m.with_stored_sessions(m.fact_sessions.checkpoint())


# ---------------------------------------------------------------- mart builds


def build_fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store ``fact_sessions`` (30-minute gap sessions); test its key and conversions."""
    stored = save_table(_marts(spark, data_dir).fact_sessions, "fact_sessions")
    run_data_tests(
        {
            "fact_sessions_session_id_unique": quality.check_unique(stored, "session_id"),
            "fact_sessions_session_id_not_null": quality.check_not_null(stored, "session_id"),
            "fact_sessions_one_event_conversions": quality.one_event_conversions(stored),
        },
        table="fact_sessions_test_failures",
    )
    return stored


def build_fact_sessions_source_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the session mart keyed by the tracker's raw session ids."""
    events = read_raw(spark, data_dir, "web_events")
    return save_table(sessions.fact_sessions_from_raw_ids(events), "fact_sessions_source_mode")


def _store_orders(m: MartBuilder, df: DataFrame, name: str) -> DataFrame:
    stored = save_table(df, name)
    run_data_tests(
        {
            f"{name}_order_id_unique": quality.check_unique(stored, "order_id"),
            f"{name}_order_id_not_null": quality.check_not_null(stored, "order_id"),
        },
        table=f"{name}_test_failures",
    )
    return stored


def build_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store ``fact_orders``: delivered orders with revenue, credited to the containing session."""
    m = _marts(spark, data_dir)
    return _store_orders(m, m.fact_orders, "fact_orders")


def build_fact_orders_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the order mart resolving every account of a person."""
    m = _marts(spark, data_dir)
    return _store_orders(m, m.fact_orders_all_accounts, "fact_orders_all_accounts")


def _store_dim(df: DataFrame, name: str) -> DataFrame:
    stored = save_table(df, name)
    run_data_tests(
        {
            f"{name}_customer_unique_id_unique": quality.check_unique(stored, "customer_unique_id"),
            f"{name}_customer_unique_id_not_null": quality.check_not_null(stored, "customer_unique_id"),
        },
        table=f"{name}_test_failures",
    )
    return stored


def build_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store ``dim_customers``: one row per person with history, recency, segment and arm."""
    return _store_dim(_marts(spark, data_dir).dim_customers, "dim_customers")


def build_dim_customers_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the customer dimension whose history spans all of a person's accounts."""
    return _store_dim(_marts(spark, data_dir).dim_customers_all_accounts, "dim_customers_all_accounts")


def build_fact_daily_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store ``fact_daily_marketing``: spend against sessions and conversions per day and channel."""
    return save_table(_marts(spark, data_dir).fact_daily_marketing, "fact_daily_marketing")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and test all four marts; one row per mart with its row count."""
    from growthlens.plans.star_schema import build_star_schema as build

    return build(spark, data_dir).row_counts


def export_marts_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the four marts and export each as headed CSV in its own new folder under ``target``.

    Without a ``target``, every export gets a new folder in the warehouse.
    """
    from growthlens.plans.star_schema import build_star_schema as build
    from growthlens.sources.csv_io import export_csv
    from growthlens.sources.tables import warehouse_root

    built = build(spark, data_dir, run_tests=False)
    return export_csv(built.marts, target or f"{warehouse_root(spark)}/exports/{uuid.uuid4().hex}")


# ---------------------------------------------------------------- staging and checks


def stage_shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw orders with typed times; store the staged table and quarantine unparsable rows."""
    staged, quarantine = staging.split_orders_on_time_text(read_raw(spark, data_dir, "shop_orders"))
    save_table(quarantine, "shop_orders_quarantine")
    return save_table(staged, "stg_orders")


def publish_staging_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the six staged inputs queryable by name, without copies, and return a dictionary of their columns.

    Orders whose time text does not parse are stored in ``shop_orders_quarantine``.
    """
    relations, quarantine = staging.staged_relations(read_raw_tables(spark, data_dir))
    save_table(quarantine, "shop_orders_quarantine")
    return quality.column_dictionary({name: publish_view(df, name) for name, df in relations.items()})


def validate_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw clickstream rows: store clean rows and quarantined rows with their reason, in one write."""
    checked = quality.event_rejections(read_raw(spark, data_dir, "web_events"))
    table = F.when(F.col("reason").isNull(), "stg_web_events").otherwise("web_events_quarantine")
    columns = {"stg_web_events": checked.drop("reason").columns, "web_events_quarantine": checked.columns}
    stored = save_tables(checked.withColumn("_table", table), "_table", columns)
    return stored["web_events_quarantine"].select("event_id", "reason")


def recover_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing users from their raw session and store the events in ``web_events_recovered``."""
    return save_table(quality.recover_users(read_raw(spark, data_dir, "web_events")), "web_events_recovered")


def screen_crawler_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sessions of people in ``fact_sessions_screened``, apart from those of crawlers; compare conversion.

    The sessions of crawlers go to ``crawler_sessions``.
    """
    m = _marts(spark, data_dir)
    marked = quality.mark_crawler_sessions(m.fact_sessions, quality.crawlers(m.events))
    table = F.when(F.col("is_crawler"), "crawler_sessions").otherwise("fact_sessions_screened")
    columns = m.fact_sessions.columns
    stored = save_tables(marked.withColumn("_table", table), "_table", {"fact_sessions_screened": columns, "crawler_sessions": columns})
    return quality.crawler_distortion(stored["fact_sessions_screened"], stored["crawler_sessions"])


def assign_ab_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every visitor to an arm from the MD5 of their id and store the assignment table."""
    return save_table(experiments.assign_ab_groups(read_raw(spark, data_dir, "web_events")), "ab_assignments")


def sort_web_events(spark: SparkSession, data_dir: str, more_feeds: Sequence[DataFrame] = ()) -> DataFrame:
    """Write the clickstream, and any other event feeds with it, in one global time order with positions.

    NULL times come last; events of one time are ordered by id.
    """
    from growthlens.operators.ordering import event_order, with_global_position

    events = staging.combine_events(read_raw(spark, data_dir, "web_events"), *more_feeds)
    return save_table(with_global_position(events, event_order()), "web_events_sorted")


def verify_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health report on the raw inputs."""
    r = read_raw_tables(spark, data_dir)
    return quality.verify_raw_data(r["web_events"], r["shop_orders"], r["shop_customers"], r["ab_test_groups"])


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values occurring more than once in raw tables whose keys should be unique."""
    return quality.duplicate_key_report(read_raw_tables(spark, data_dir))


def null_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every column of every raw table."""
    return quality.null_count_report(read_raw_tables(spark, data_dir))


def negative_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend rows with negative cost."""
    return quality.negative_spend_rows(read_raw(spark, data_dir, "marketing_spend"))


def one_event_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted gap sessions holding fewer than two events."""
    return quality.one_event_conversions(_marts(spark, data_dir).fact_sessions)


def matched_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web buyers who are also buyers in the order system."""
    r = read_raw_tables(spark, data_dir)
    return quality.matched_buyers(r["web_events"], r["shop_customers"], r["shop_orders"])


def orphan_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web buyers with no order in the order system."""
    r = read_raw_tables(spark, data_dir)
    return quality.orphan_buyers(r["web_events"], r["shop_customers"], r["shop_orders"])


def shared_raw_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw session ids sent by more than one user."""
    e = read_raw(spark, data_dir, "web_events").where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
    return (
        e.groupBy("session_id")
        .agg(F.count_distinct("user_id").alias("users"), F.count_distinct("event_id").alias("events"))
        .where(F.col("users") >= 2)
    )


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each event type in the raw clickstream."""
    return analytics.event_type_counts(read_raw(spark, data_dir, "web_events"))


def ab_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment rows and share per arm."""
    return experiments.arm_shares(read_raw(spark, data_dir, "ab_test_groups"))


# ---------------------------------------------------------------- sessions


def tag_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its user's gap-session number and session id."""
    return sessions.event_session_tags(sessions.number_events(read_raw(spark, data_dir, "web_events")))


def events_with_session_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of a gap session with the session's first-touch source and device."""
    return sessions.events_with_session_first_touch(_marts(spark, data_dir).tagged_events)


def session_stage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gap session: cart, checkout and purchase flags and the number of orders."""
    return sessions.session_stage_flags(_marts(spark, data_dir).numbered_sessions)


def daily_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and conversions per start date and channel."""
    return marketing.daily_channel_sessions(_marts(spark, data_dir).fact_sessions)


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each funnel step and the share lost per step."""
    return analytics.funnel_dropoff(_marts(spark, data_dir).fact_sessions)


def funnel_by_channel_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel steps and loss per step for each traffic source and device."""
    return analytics.funnel_by_channel_device(_marts(spark, data_dir).fact_sessions)


def sessions_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: sessions up to and including the first converted one."""
    return analytics.sessions_to_purchase(_marts(spark, data_dir).numbered_sessions)


def session_page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page follows each other page in a session, entries and exits included."""
    return journeys.session_page_flow(read_raw(spark, data_dir, "web_events"))


def engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: sessions, last session start and days since it."""
    return analytics.engagement_profile(_marts(spark, data_dir).fact_sessions)


def bounce_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of single-event sessions per traffic source."""
    return analytics.bounce_rate_by_channel(_marts(spark, data_dir).fact_sessions)


def conversion_rate_by_channel_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session conversion rate per traffic source and device."""
    return analytics.conversion_rate_by_channel_device(_marts(spark, data_dir).fact_sessions)


# ---------------------------------------------------------------- orders and attribution


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders joined to every customer row of their account, unknown accounts kept."""
    m = _marts(spark, data_dir)
    return orders.orders_with_customers(m.orders, m.all_customers)


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each delivered order to the person's first session, if it began by the purchase."""
    m = _marts(spark, data_dir)
    return orders.first_touch_attribution(m.orders_with_revenue, m.fact_sessions)


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each delivered order to the person's latest session begun at or before the purchase."""
    m = _marts(spark, data_dir)
    return orders.last_touch_attribution(m.orders_with_revenue, m.fact_sessions)


def attribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per channel under session-match, first-touch and last-touch rules."""
    m = _marts(spark, data_dir)
    return analytics.attribution_comparison(orders.credit_all_rules(m.orders_with_revenue, m.fact_sessions))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions credited to channels by how many would be lost without each of them."""
    return journeys.markov_attribution(_marts(spark, data_dir).numbered_sessions)


def revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per traffic source of the order mart."""
    return analytics.revenue_by_source(_marts(spark, data_dir).fact_orders)


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and revenue share per customer state."""
    m = _marts(spark, data_dir)
    return analytics.revenue_by_state(m.orders_with_revenue, m.all_customers)


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late deliveries, delivery days and freight per customer state."""
    m = _marts(spark, data_dir)
    staged, _ = staging.split_orders_on_time_text(m.raw["shop_orders"])
    return orders.delivery_performance(staged, m.all_customers, m.raw["order_items"])


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime revenue, orders and average order value per person."""
    return analytics.customer_lifetime_value(_marts(spark, data_dir).orders_with_revenue)


def channel_first_touch_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, orders, revenue and revenue per buyer by the channel of each buyer's first session."""
    m = _marts(spark, data_dir)
    return analytics.channel_first_touch_ltv(m.orders_with_revenue, m.fact_sessions)


def channel_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and channel, how the revenue of newly won buyers pays back the month's ad spend over time."""
    m = _marts(spark, data_dir)
    placed = orders.orders_with_revenue(m.orders, m.all_customers, m.items)
    return analytics.channel_payback(placed, m.fact_sessions, m.raw["marketing_spend"])


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-purchase week, the share of its buyers ordering in each later week."""
    return analytics.weekly_cohort_retention(_marts(spark, data_dir).orders_with_revenue)


def attribution_coverage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month, the share of orders and revenue the session match credited."""
    return analytics.attribution_coverage_monthly(_marts(spark, data_dir).fact_orders)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivered orders and revenue with the session-credited part."""
    return analytics.daily_revenue(_marts(spark, data_dir).fact_orders)


# ---------------------------------------------------------------- customers


def build_customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store ``customer_timeline``: each person's web events and order milestones in time order."""
    m = _marts(spark, data_dir)
    staged, _ = staging.split_orders_on_time_text(m.raw["shop_orders"])
    return save_table(journeys.customer_timeline(m.events, staged, m.all_customers), "customer_timeline")


def segment_migration_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per month by the segment they came from and the one they are in."""
    m = _marts(spark, data_dir)
    return customers.segment_migration(m.orders, m.all_customers)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and buyers per segment and arm."""
    return analytics.segment_summary(_marts(spark, data_dir).dim_customers)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person joining segment, arm, order value and web engagement."""
    m = _marts(spark, data_dir)
    return analytics.customer_360(m.dim_customers, m.orders_with_revenue, m.fact_sessions)


# ---------------------------------------------------------------- marketing


def channel_cac_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition cost per channel over all days, cheapest first."""
    cac = marketing.channel_cac(_marts(spark, data_dir).fact_daily_marketing)
    return marketing.rank_channels(cac).select(
        "channel", "total_spend", "total_conversions", "calculated_cac", F.col("cac_rank").cast("int")
    )


def monthly_channel_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition cost per channel per calendar month."""
    return marketing.monthly_channel_cac(_marts(spark, data_dir).fact_daily_marketing)


def spend_session_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, reported against observed sessions."""
    return marketing.spend_session_reconciliation(_marts(spark, data_dir).fact_daily_marketing)


def estimate_marketing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per day and channel estimated from raw sessions and the cost-per-click card."""
    return marketing.estimate_spend(read_raw(spark, data_dir, "web_events"))


def roas_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on ad spend per channel and overall."""
    m = _with_sessions_stored(spark, data_dir)
    return analytics.roas_by_channel(m.fact_orders, m.fact_daily_marketing)


def dim_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel dimension over the order and daily marketing marts."""
    m = _with_sessions_stored(spark, data_dir)
    return analytics.dim_channels(m.fact_orders, m.fact_daily_marketing)


def channel_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-channel scorecard of spend, sessions, orders, revenue and ROAS."""
    m = _with_sessions_stored(spark, data_dir)
    return analytics.channel_performance_daily(m.fact_orders, m.fact_daily_marketing)


# ---------------------------------------------------------------- experiments


def ab_test_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled two-proportion z-test of session conversion, test against control."""
    m = _marts(spark, data_dir)
    return experiments.ab_ztest(experiments.ab_arm_summary(m.fact_sessions, m.groups))


def ab_test_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled z-test within each device."""
    m = _marts(spark, data_dir)
    summary = experiments.ab_arm_summary(m.fact_sessions, m.groups, by=["device"])
    return experiments.ab_ztest(summary, by=["device"])


def ab_test_sequential_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled z-test on cumulative sessions up to each day, to see when the result stabilised."""
    m = _marts(spark, data_dir)
    return experiments.sequential_ztest_by_day(m.fact_sessions, m.groups)


def experiment_power(spark: SparkSession, data_dir: str, lift: float = 0.004) -> DataFrame:
    """Sessions each arm needs to detect an absolute conversion lift over the observed control rate."""
    m = _marts(spark, data_dir)
    return experiments.required_sessions(experiments.ab_arm_summary(m.fact_sessions, m.groups), lift)


def ab_test_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test of revenue per person between the arms, every account's orders and non-buyers included."""
    m = _marts(spark, data_dir)
    return experiments.revenue_test(m.groups, orders.orders_with_revenue(m.orders, m.all_customers, m.items))


def conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute and relative conversion lift of test over control."""
    m = _marts(spark, data_dir)
    return experiments.conversion_lift(experiments.ab_arm_summary(m.fact_sessions, m.groups))


# ---------------------------------------------------------------- approximate dashboards


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per day and channel."""
    return approx.approx_daily_unique_visitors(read_raw(spark, data_dir, "web_events"))


def approx_daily_distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct raw sessions per day and channel."""
    return approx.approx_daily_distinct_sessions(read_raw(spark, data_dir, "web_events"))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate session duration quantiles per traffic source."""
    return approx.approx_session_duration_quantiles(_marts(spark, data_dir).fact_sessions)
