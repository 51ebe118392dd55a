"""SQL, in DuckDB's dialect, stating what each job returns over the raw tables.

These statements are a second, deliberately plain formulation of the jobs:
ordinary per-user windows and a range join, with no skew handling.  The test
suite runs them in DuckDB over the same Parquet files (registered as views
named after the tables) and compares their rows with the Spark jobs' rows.

Each constant below is a complete query.  Shared steps are kept as common
table expressions and joined into the queries that need them.
"""

from __future__ import annotations

TS_FORMAT = "'%Y-%m-%d %H:%M:%S'"

# Gap sessions: dedupe by event id, per-user lag on minute-truncated time,
# running count of session starts, first touch by window, then one row per session.
GAP_SESSIONS_CTE = """
ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY timestamp) AS rn FROM web_events
  ) WHERE rn = 1 AND user_id IS NOT NULL AND timestamp IS NOT NULL
),
lagged AS (
  SELECT *, date_trunc('minute', timestamp) AS m,
         lag(date_trunc('minute', timestamp)) OVER (PARTITION BY user_id ORDER BY timestamp, event_id) AS pm
  FROM ev
),
indexed AS (
  SELECT *, sum(CASE WHEN pm IS NULL OR date_diff('minute', pm, m) > 30 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY timestamp, event_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS idx
  FROM lagged
),
tagged AS (
  SELECT *, md5(user_id || '-' || CAST(idx AS VARCHAR)) AS sid,
         first_value(source) OVER (PARTITION BY user_id, idx ORDER BY timestamp, event_id) AS fsrc,
         first_value(device) OVER (PARTITION BY user_id, idx ORDER BY timestamp, event_id) AS fdev
  FROM indexed
),
fs AS (
  SELECT sid AS session_id, user_id,
         min(timestamp) AS session_start_at, max(timestamp) AS session_end_at,
         CAST(date_diff('second', date_trunc('second', min(timestamp)), date_trunc('second', max(timestamp))) AS BIGINT)
           AS duration_seconds,
         count(*) AS events_count,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
         count(*) FILTER (WHERE event_type = 'checkout_start') AS checkouts,
         fsrc AS traffic_source, fdev AS device,
         CAST(max(CASE WHEN event_type = 'order_placed' THEN 1 ELSE 0 END) AS INTEGER) AS is_converted
  FROM tagged GROUP BY sid, user_id, fsrc, fdev
)"""

# Delivered orders, the kept account per person, revenue, and the containing session.
ORDERS_CTE = f"""
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id DESC) AS rn FROM shop_customers
  ) WHERE rn = 1
),
dlv AS (
  SELECT order_id, customer_id, try_strptime(order_purchase_timestamp, {TS_FORMAT}) AS purchase_at
  FROM shop_orders WHERE order_status = 'delivered'
),
item_totals AS (
  SELECT order_id, sum(CAST(price AS DECIMAL(10,2))) AS v
  FROM (SELECT DISTINCT order_id, order_item_id, price FROM order_items) GROUP BY order_id
),
oe AS (
  SELECT d.order_id, d.customer_id, k.customer_unique_id, d.purchase_at,
         CAST(coalesce(i.v, 0) AS DECIMAL(20,2)) AS revenue
  FROM dlv d JOIN kept k USING (customer_id) LEFT JOIN item_totals i USING (order_id)
),
fo AS (
  SELECT order_id, customer_id, customer_unique_id, session_id,
         coalesce(traffic_source, 'Direct/Unknown') AS traffic_source, coalesce(device, 'Unknown') AS device,
         purchase_at, revenue, 1 AS is_order
  FROM (
    SELECT oe.*, s.session_id, s.traffic_source, s.device,
           row_number() OVER (PARTITION BY oe.order_id ORDER BY s.session_start_at DESC NULLS LAST, s.session_id) AS rn
    FROM oe LEFT JOIN fs s
      ON oe.customer_unique_id = s.user_id AND oe.purchase_at BETWEEN s.session_start_at AND s.session_end_at
  ) WHERE rn = 1
)"""

# Same as ORDERS_CTE but resolving every account, not only the kept one.
ORDERS_ALL_ACCOUNTS_CTE = ORDERS_CTE.replace(
    "FROM dlv d JOIN kept k USING (customer_id)", "FROM dlv d JOIN shop_customers k USING (customer_id)"
)

ARMS_CTE = """
arms AS (
  SELECT customer_unique_id, min(ab_group) AS ab_group FROM ab_test_groups
  WHERE customer_unique_id IS NOT NULL AND ab_group IS NOT NULL GROUP BY customer_unique_id
)"""


def _dim_cte(history_accounts: str) -> str:
    return f"""
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id DESC) AS rn FROM shop_customers
  ) WHERE rn = 1
),
parsed AS (
  SELECT order_id, customer_id, order_status, try_strptime(order_purchase_timestamp, {TS_FORMAT}) AS purchase_at
  FROM shop_orders
),
snap AS (SELECT max(purchase_at) AS snapshot_at FROM parsed),
hist AS (
  SELECT k.customer_unique_id, count(p.order_id) AS total_orders,
         min(p.purchase_at) AS first_order_at, max(p.purchase_at) AS last_order_at
  FROM parsed p JOIN {history_accounts} k USING (customer_id)
  WHERE p.order_status = 'delivered' GROUP BY k.customer_unique_id
),{ARMS_CTE},
dim AS (
  SELECT k.customer_id, k.customer_unique_id, k.customer_zip_code_prefix AS zip_code, k.customer_city AS city,
         k.customer_state AS state, md5(k.customer_unique_id) AS user_key,
         h.total_orders, h.first_order_at, h.last_order_at,
         CAST(date_diff('day', CAST(h.last_order_at AS DATE), CAST(snap.snapshot_at AS DATE)) AS BIGINT) AS recency_days,
         CASE WHEN date_diff('day', CAST(h.last_order_at AS DATE), CAST(snap.snapshot_at AS DATE)) <= 90
                   AND h.total_orders >= 3 THEN 'VIP'
              WHEN date_diff('day', CAST(h.last_order_at AS DATE), CAST(snap.snapshot_at AS DATE)) <= 180 THEN 'Active'
              ELSE 'Churned' END AS customer_segment,
         coalesce(a.ab_group, 'control') AS ab_group
  FROM kept k LEFT JOIN hist h USING (customer_unique_id) LEFT JOIN arms a USING (customer_unique_id) CROSS JOIN snap
)"""


DIM_CTE = _dim_cte("kept")
DIM_ALL_ACCOUNTS_CTE = _dim_cte("shop_customers")

DAILY_MARKETING_CTE = """
ds AS (
  SELECT CAST(session_start_at AS DATE) AS date, traffic_source, count(*) AS sessions, sum(is_converted) AS conversions
  FROM fs GROUP BY 1, 2
),
sp AS (
  SELECT date AS spend_date, source AS channel, CAST(CAST(cost AS VARCHAR) AS DECIMAL(10,2)) AS cost,
         CAST(sessions AS INTEGER) AS reported_sessions
  FROM marketing_spend
),
fdm AS (
  SELECT coalesce(ds.date, sp.spend_date) AS date, coalesce(ds.traffic_source, sp.channel) AS channel,
         CAST(coalesce(sp.cost, 0) AS DECIMAL(12,2)) AS cost,
         CAST(coalesce(sp.reported_sessions, 0) AS INTEGER) AS reported_sessions,
         CAST(coalesce(ds.sessions, 0) AS BIGINT) AS attribution_sessions,
         CAST(coalesce(ds.conversions, 0) AS BIGINT) AS attribution_conversions,
         CASE WHEN coalesce(ds.conversions, 0) > 0 THEN CAST(coalesce(sp.cost, 0) AS DOUBLE) / ds.conversions
              ELSE 0.0 END AS calculated_cac
  FROM ds FULL OUTER JOIN sp ON ds.date = sp.spend_date AND ds.traffic_source = sp.channel
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


# Normal upper tail (Abramowitz and Stegun 26.2.17) for the z-test's p-value.
def _p_value(z: str) -> str:
    t = f"(1.0 / (1.0 + 0.2316419 * abs({z})))"
    poly = (
        f"({t} * (0.319381530 + {t} * (-0.356563782 + {t} * (1.781477937 + {t} * (-1.821255978 + {t} * 1.330274429)))))"
    )
    # least() skips NULLs, so a NULL z must be kept NULL explicitly.
    return f"CASE WHEN {z} IS NOT NULL THEN least(1.0, 2.0 * exp(-({z}) * ({z}) / 2.0) / sqrt(2.0 * pi()) * {poly}) END"


def _ztest_select(src: str, by: str = "") -> str:
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    z = "z_score"
    return f"""
zt_arms AS (
  SELECT {key}
    CAST(sum(CASE WHEN ab_group = 'control' THEN visitors END) AS BIGINT) AS control_visitors,
    CAST(sum(CASE WHEN ab_group = 'control' THEN conversions END) AS BIGINT) AS control_conversions,
    CAST(sum(CASE WHEN ab_group = 'test' THEN visitors END) AS BIGINT) AS test_visitors,
    CAST(sum(CASE WHEN ab_group = 'test' THEN conversions END) AS BIGINT) AS test_conversions,
    count(*) FILTER (WHERE ab_group = 'control') AS n_c, count(*) FILTER (WHERE ab_group = 'test') AS n_t,
    count(*) FILTER (WHERE ab_group NOT IN ('control', 'test')) AS n_o
  FROM {src} {group}
),
zt_rates AS (
  SELECT *, CAST(control_conversions AS DOUBLE) / control_visitors AS control_rate,
         CAST(test_conversions AS DOUBLE) / test_visitors AS test_rate,
         CAST(control_conversions + test_conversions AS DOUBLE) / (control_visitors + test_visitors) AS pooled
  FROM zt_arms WHERE n_c = 1 AND n_t = 1 AND n_o = 0
),
zt_se AS (
  SELECT *, test_rate - control_rate AS difference,
         sqrt(pooled * (1 - pooled) * (1.0 / control_visitors + 1.0 / test_visitors)) AS se FROM zt_rates
),
zt AS (
  SELECT *, CASE WHEN se > 0 THEN difference / se END AS {z} FROM zt_se
)
SELECT {key}control_visitors, control_conversions, test_visitors, test_conversions, control_rate, test_rate,
       difference, z_score, {_p_value(z)} AS p_value, coalesce({_p_value(z)} < 0.05, false) AS significant
FROM zt"""


ARM_SUMMARY_CTE = """
arm_summary AS (
  SELECT a.ab_group, count(*) AS visitors, sum(s.is_converted) AS conversions
  FROM fs s JOIN arms a ON s.user_id = a.customer_unique_id GROUP BY a.ab_group
)"""

ARM_DEVICE_SUMMARY_CTE = """
arm_summary AS (
  SELECT s.device, a.ab_group, count(*) AS visitors, sum(s.is_converted) AS conversions
  FROM fs s JOIN arms a ON s.user_id = a.customer_unique_id GROUP BY s.device, a.ab_group
)"""

FACT_SESSIONS_SQL = _with(GAP_SESSIONS_CTE) + "SELECT * FROM fs"

FACT_SESSIONS_SOURCE_MODE_SQL = """
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY timestamp) AS rn FROM web_events
  ) WHERE rn = 1 AND session_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL
),
touched AS (
  SELECT *, first_value(source) OVER (PARTITION BY session_id, user_id ORDER BY timestamp, event_id) AS fsrc,
            first_value(device) OVER (PARTITION BY session_id, user_id ORDER BY timestamp, event_id) AS fdev
  FROM ev
)
SELECT session_id, user_id, min(timestamp) AS session_start_at, max(timestamp) AS session_end_at,
       CAST(date_diff('second', date_trunc('second', min(timestamp)), date_trunc('second', max(timestamp))) AS BIGINT)
         AS duration_seconds,
       count(*) AS events_count,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'checkout_start') AS checkouts,
       fsrc AS traffic_source, fdev AS device,
       CAST(max(CASE WHEN event_type = 'order_placed' THEN 1 ELSE 0 END) AS INTEGER) AS is_converted
FROM touched GROUP BY session_id, user_id, fsrc, fdev
"""

FACT_ORDERS_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE) + "SELECT * FROM fo"
FACT_ORDERS_ALL_ACCOUNTS_SQL = _with(GAP_SESSIONS_CTE, ORDERS_ALL_ACCOUNTS_CTE) + "SELECT * FROM fo"
DIM_CUSTOMERS_SQL = _with(DIM_CTE) + "SELECT * FROM dim"
DIM_CUSTOMERS_ALL_ACCOUNTS_SQL = _with(DIM_ALL_ACCOUNTS_CTE) + "SELECT * FROM dim"
FACT_DAILY_MARKETING_SQL = _with(GAP_SESSIONS_CTE, DAILY_MARKETING_CTE) + "SELECT * FROM fdm"

STAR_SCHEMA_ROW_COUNTS_SQL = (
    _with(GAP_SESSIONS_CTE, ORDERS_CTE, DAILY_MARKETING_CTE, DIM_CTE.replace("kept AS", "kept2 AS").replace("kept k", "kept2 k"))
    + """SELECT 'fact_sessions' AS mart, count(*) AS row_count FROM fs
UNION ALL SELECT 'fact_orders', count(*) FROM fo
UNION ALL SELECT 'dim_customers', count(*) FROM dim
UNION ALL SELECT 'fact_daily_marketing', count(*) FROM fdm"""
)

AB_TEST_SIGNIFICANCE_SQL = _with(GAP_SESSIONS_CTE, ARMS_CTE, ARM_SUMMARY_CTE, _ztest_select("arm_summary"))
AB_TEST_BY_DEVICE_SQL = _with(
    GAP_SESSIONS_CTE, ARMS_CTE, ARM_DEVICE_SUMMARY_CTE, _ztest_select("arm_summary", by="device")
)

CONVERSION_LIFT_SQL = _with(GAP_SESSIONS_CTE, ARMS_CTE, ARM_SUMMARY_CTE) + """,
two AS (
  SELECT CAST(sum(CASE WHEN ab_group = 'control' THEN conversions END) AS DOUBLE)
           / sum(CASE WHEN ab_group = 'control' THEN visitors END) AS control_rate,
         CAST(sum(CASE WHEN ab_group = 'test' THEN conversions END) AS DOUBLE)
           / sum(CASE WHEN ab_group = 'test' THEN visitors END) AS test_rate,
         count(*) FILTER (WHERE ab_group = 'control') AS n_c, count(*) FILTER (WHERE ab_group = 'test') AS n_t,
         count(*) FILTER (WHERE ab_group NOT IN ('control', 'test')) AS n_o
  FROM arm_summary
)
SELECT control_rate, test_rate, test_rate - control_rate AS absolute_lift,
       CASE WHEN control_rate <> 0 THEN (test_rate - control_rate) / control_rate END AS relative_lift
FROM two WHERE n_c = 1 AND n_t = 1 AND n_o = 0"""

CHANNEL_CAC_RANKING_SQL = _with(GAP_SESSIONS_CTE, DAILY_MARKETING_CTE) + """,
cac AS (
  SELECT channel, CAST(sum(cost) AS DECIMAL(22,2)) AS total_spend, CAST(sum(attribution_conversions) AS BIGINT) AS total_conversions
  FROM fdm GROUP BY channel
),
c2 AS (
  SELECT *, CASE WHEN total_conversions > 0 THEN CAST(total_spend AS DOUBLE) / total_conversions ELSE 0.0 END AS calculated_cac
  FROM cac
)
SELECT channel, total_spend, total_conversions, calculated_cac,
       CAST(row_number() OVER (ORDER BY calculated_cac, channel NULLS LAST) AS INTEGER) AS cac_rank
FROM c2"""

ASSIGN_AB_GROUPS_SQL = """
SELECT DISTINCT user_id AS customer_unique_id,
       CASE WHEN ('0x' || substr(md5(user_id), 1, 8))::BIGINT % 2 = 0 THEN 'test' ELSE 'control' END AS ab_group
FROM web_events WHERE user_id IS NOT NULL
"""

ESTIMATE_MARKETING_SPEND_SQL = """
WITH d AS (
  SELECT CAST(timestamp AS DATE) AS date, source, count(DISTINCT session_id) AS sessions
  FROM web_events WHERE timestamp IS NOT NULL AND source IS NOT NULL GROUP BY 1, 2
)
SELECT date, source,
       CAST(sessions * CASE source WHEN 'paid_search' THEN 1.20 WHEN 'social_instagram' THEN 0.75
                               WHEN 'social_facebook' THEN 0.60 WHEN 'email' THEN 0.05 ELSE 0 END AS DECIMAL(20,2)) AS cost,
       sessions
FROM d
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS events FROM web_events WHERE event_type IS NOT NULL GROUP BY event_type
"""

AB_GROUP_SHARES_SQL = """
WITH g AS (SELECT ab_group, count(*) AS assignments FROM ab_test_groups WHERE ab_group IS NOT NULL GROUP BY ab_group)
SELECT ab_group, assignments, CAST(assignments AS DOUBLE) / sum(assignments) OVER () AS share FROM g
"""

_BUYERS_CTE = """
web AS (SELECT DISTINCT user_id FROM web_events WHERE event_type = 'order_placed' AND user_id IS NOT NULL),
real AS (
  SELECT DISTINCT c.customer_unique_id FROM shop_customers c
  WHERE c.customer_unique_id IS NOT NULL AND c.customer_id IN (SELECT customer_id FROM shop_orders)
)"""

MATCHED_BUYERS_SQL = _with(_BUYERS_CTE) + "SELECT user_id AS customer_unique_id FROM web WHERE user_id IN (SELECT customer_unique_id FROM real)"
ORPHAN_BUYERS_SQL = _with(_BUYERS_CTE) + "SELECT user_id FROM web WHERE user_id NOT IN (SELECT customer_unique_id FROM real)"

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'shop_orders' AS relation, order_id AS key_value, count(*) AS occurrences FROM shop_orders
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'shop_customers', customer_id, count(*) FROM shop_customers
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'web_events', event_id, count(*) FROM web_events
  WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL SELECT 'ab_test_groups', customer_unique_id, count(*) FROM ab_test_groups
  WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id HAVING count(*) > 1
UNION ALL SELECT 'order_items', order_id || '|' || CAST(order_item_id AS VARCHAR), count(*) FROM order_items
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL SELECT 'marketing_spend', strftime(date, '%Y-%m-%d') || '|' || source, count(*) FROM marketing_spend
  WHERE date IS NOT NULL AND source IS NOT NULL GROUP BY date, source HAVING count(*) > 1
"""

NEGATIVE_SPEND_ROWS_SQL = """
SELECT date, source, CAST(CAST(cost AS VARCHAR) AS DECIMAL(10,2)) AS cost, sessions FROM marketing_spend
WHERE CAST(CAST(cost AS VARCHAR) AS DECIMAL(10,2)) < 0
"""

ONE_EVENT_CONVERSIONS_SQL = _with(GAP_SESSIONS_CTE) + "SELECT session_id, user_id, events_count FROM fs WHERE is_converted = 1 AND events_count < 2"

ORDERS_WITH_CUSTOMERS_SQL = f"""
SELECT o.order_id, o.customer_id, try_strptime(o.order_purchase_timestamp, {TS_FORMAT}) AS purchase_at,
       c.customer_unique_id, c.customer_city AS city, c.customer_state AS state
FROM shop_orders o LEFT JOIN shop_customers c USING (customer_id)
WHERE o.order_status = 'delivered'
"""

DAILY_CHANNEL_SESSIONS_SQL = _with(GAP_SESSIONS_CTE) + """SELECT CAST(session_start_at AS DATE) AS date, traffic_source,
       count(*) AS sessions, CAST(sum(is_converted) AS BIGINT) AS conversions FROM fs GROUP BY 1, 2"""

SESSION_STAGE_FLAGS_SQL = _with(GAP_SESSIONS_CTE) + """SELECT sid AS session_id,
       CAST(max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS INTEGER) AS has_cart,
       CAST(max(CASE WHEN event_type = 'checkout_start' THEN 1 ELSE 0 END) AS INTEGER) AS has_checkout,
       CAST(max(CASE WHEN event_type = 'order_placed' THEN 1 ELSE 0 END) AS INTEGER) AS has_purchase,
       count(*) FILTER (WHERE event_type = 'order_placed') AS orders
FROM tagged GROUP BY sid"""

TAG_EVENT_SESSIONS_SQL = _with(GAP_SESSIONS_CTE) + """SELECT event_id, user_id, timestamp AS event_at,
       CAST(date_diff('minute', pm, m) AS BIGINT) AS minutes_since_previous, CAST(idx AS BIGINT) AS session_index,
       sid AS session_id
FROM tagged"""

EVENTS_WITH_SESSION_FIRST_TOUCH_SQL = _with(GAP_SESSIONS_CTE) + """SELECT event_id, sid AS session_id,
       fsrc AS first_source, fdev AS first_device FROM tagged"""

FIRST_TOUCH_ATTRIBUTION_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE) + """,
first_s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start_at, session_id) AS rn FROM fs
  ) WHERE rn = 1
)
SELECT fo.order_id, fo.customer_unique_id,
       CASE WHEN f.session_start_at <= fo.purchase_at THEN f.session_id END AS session_id,
       coalesce(CASE WHEN f.session_start_at <= fo.purchase_at THEN f.traffic_source END, 'Direct/Unknown') AS traffic_source,
       fo.revenue
FROM fo LEFT JOIN first_s f ON fo.customer_unique_id = f.user_id"""

LAST_TOUCH_ATTRIBUTION_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE) + """,
cand AS (
  SELECT fo.order_id, fo.customer_unique_id, fo.revenue, s.session_id, s.traffic_source,
         row_number() OVER (PARTITION BY fo.order_id ORDER BY s.session_start_at DESC NULLS LAST, s.session_id) AS rn
  FROM fo LEFT JOIN fs s ON fo.customer_unique_id = s.user_id AND s.session_start_at <= fo.purchase_at
)
SELECT order_id, customer_unique_id, session_id, coalesce(traffic_source, 'Direct/Unknown') AS traffic_source, revenue
FROM cand WHERE rn = 1"""

REVENUE_BY_SOURCE_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE) + """SELECT traffic_source, count(*) AS orders,
       CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue FROM fo GROUP BY traffic_source"""

ROAS_BY_CHANNEL_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE, DAILY_MARKETING_CTE) + """,
rev AS (SELECT traffic_source AS channel, sum(revenue) AS r FROM fo GROUP BY 1),
spd AS (SELECT channel, sum(cost) AS s FROM fdm WHERE channel IS NOT NULL GROUP BY 1),
per AS (
  SELECT coalesce(rev.channel, spd.channel) AS channel, false AS is_total,
         CAST(coalesce(r, 0) AS DECIMAL(30,2)) AS revenue, CAST(coalesce(s, 0) AS DECIMAL(30,2)) AS spend
  FROM rev FULL OUTER JOIN spd ON rev.channel = spd.channel
),
allrows AS (
  SELECT * FROM per
  UNION ALL SELECT NULL, true, CAST(coalesce(sum(revenue), 0) AS DECIMAL(30,2)), CAST(coalesce(sum(spend), 0) AS DECIMAL(30,2)) FROM per
)
SELECT *, CASE WHEN spend > 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS roas FROM allrows"""

FUNNEL_DROPOFF_SQL = _with(GAP_SESSIONS_CTE) + """,
c AS (
  SELECT count(*) FILTER (WHERE page_views > 0) AS s1,
         count(*) FILTER (WHERE page_views > 0 AND add_to_carts > 0) AS s2,
         count(*) FILTER (WHERE page_views > 0 AND add_to_carts > 0 AND checkouts > 0) AS s3,
         count(*) FILTER (WHERE page_views > 0 AND add_to_carts > 0 AND checkouts > 0 AND is_converted = 1) AS s4
  FROM fs
),
steps AS (
  SELECT 1 AS step, 'view' AS step_name, s1 AS sessions, NULL::BIGINT AS prev FROM c
  UNION ALL SELECT 2, 'cart', s2, s1 FROM c
  UNION ALL SELECT 3, 'checkout', s3, s2 FROM c
  UNION ALL SELECT 4, 'order', s4, s3 FROM c
)
SELECT CAST(step AS INTEGER) AS step, step_name, sessions,
       CASE WHEN prev > 0 THEN 1.0 - CAST(sessions AS DOUBLE) / prev END AS dropoff FROM steps"""

SESSIONS_TO_PURCHASE_SQL = _with(GAP_SESSIONS_CTE) + """,
ordered AS (
  SELECT user_id, is_converted, row_number() OVER (PARTITION BY user_id ORDER BY session_start_at, session_id) AS pos FROM fs
)
SELECT user_id, CAST(min(pos) AS BIGINT) AS sessions_to_purchase FROM ordered WHERE is_converted = 1 GROUP BY user_id"""

DIM_CHANNELS_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE, DAILY_MARKETING_CTE) + """SELECT DISTINCT channel FROM (
  SELECT traffic_source AS channel FROM fo UNION ALL SELECT channel FROM fdm
) WHERE channel IS NOT NULL"""

REVENUE_BY_STATE_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE) + """,
per AS (
  SELECT c.customer_state AS state, count(*) AS orders, CAST(sum(fo.revenue) AS DECIMAL(30,2)) AS revenue
  FROM fo LEFT JOIN shop_customers c USING (customer_id) GROUP BY c.customer_state
)
SELECT state, orders, revenue,
       CASE WHEN sum(revenue) OVER () > 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS revenue_share
FROM per"""

ENGAGEMENT_PROFILE_SQL = _with(GAP_SESSIONS_CTE) + """SELECT user_id, count(*) AS sessions, max(session_start_at) AS last_session_at,
       CAST(date_diff('day', CAST(max(session_start_at) AS DATE), (SELECT CAST(max(session_start_at) AS DATE) FROM fs)) AS BIGINT)
         AS days_since_last_session
FROM fs GROUP BY user_id"""

CUSTOMER_LIFETIME_VALUE_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE) + """SELECT customer_unique_id, count(*) AS orders,
       CAST(sum(revenue) AS DECIMAL(30,2)) AS lifetime_revenue, CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_order_value,
       min(purchase_at) AS first_purchase_at, max(purchase_at) AS last_purchase_at
FROM fo GROUP BY customer_unique_id"""

BOUNCE_RATE_BY_CHANNEL_SQL = _with(GAP_SESSIONS_CTE) + """SELECT traffic_source, count(*) AS sessions,
       count(*) FILTER (WHERE events_count = 1) AS bounces,
       CAST(count(*) FILTER (WHERE events_count = 1) AS DOUBLE) / count(*) AS bounce_rate
FROM fs GROUP BY traffic_source"""

CONVERSION_RATE_BY_CHANNEL_DEVICE_SQL = _with(GAP_SESSIONS_CTE) + """SELECT traffic_source, device, count(*) AS sessions,
       CAST(sum(is_converted) AS BIGINT) AS conversions, CAST(sum(is_converted) AS DOUBLE) / count(*) AS conversion_rate
FROM fs GROUP BY traffic_source, device"""

CHANNEL_PERFORMANCE_DAILY_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE, DAILY_MARKETING_CTE) + """,
mk AS (
  SELECT date, channel, sum(cost) AS c, sum(attribution_sessions) AS s, sum(attribution_conversions) AS v
  FROM fdm WHERE channel IS NOT NULL GROUP BY 1, 2
),
od AS (SELECT CAST(purchase_at AS DATE) AS date, traffic_source AS channel, count(*) AS o, sum(revenue) AS r FROM fo GROUP BY 1, 2),
j AS (
  SELECT coalesce(mk.date, od.date) AS date, coalesce(mk.channel, od.channel) AS channel,
         CAST(coalesce(c, 0) AS DECIMAL(22,2)) AS cost, CAST(coalesce(s, 0) AS BIGINT) AS attribution_sessions,
         CAST(coalesce(v, 0) AS BIGINT) AS attribution_conversions, CAST(coalesce(o, 0) AS BIGINT) AS orders,
         CAST(coalesce(r, 0) AS DECIMAL(30,2)) AS revenue
  FROM mk FULL OUTER JOIN od ON mk.date = od.date AND mk.channel = od.channel
)
SELECT *, CASE WHEN cost > 0 THEN CAST(revenue AS DOUBLE) / CAST(cost AS DOUBLE) END AS roas FROM j"""

CUSTOMER_360_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE, DIM_CTE.replace("kept AS", "kept2 AS").replace("kept k", "kept2 k")) + """,
rev AS (SELECT customer_unique_id, sum(revenue) AS r FROM fo GROUP BY 1),
web AS (
  SELECT user_id, count(*) AS n, max(session_start_at) AS last_session_at,
         arg_min(struct_pack(t := traffic_source), struct_pack(a := session_start_at, b := session_id)).t AS first_source
  FROM fs GROUP BY user_id
)
SELECT d.customer_unique_id, d.customer_segment, d.ab_group, d.total_orders,
       CAST(coalesce(rev.r, 0) AS DECIMAL(30,2)) AS lifetime_revenue, CAST(coalesce(web.n, 0) AS BIGINT) AS sessions,
       web.last_session_at, web.first_source
FROM dim d LEFT JOIN rev USING (customer_unique_id) LEFT JOIN web ON d.customer_unique_id = web.user_id"""

SEGMENT_SUMMARY_SQL = _with(DIM_CTE) + """SELECT customer_segment, ab_group, count(*) AS people, count(total_orders) AS buyers
FROM dim GROUP BY 1, 2"""

MONTHLY_CHANNEL_CAC_SQL = _with(GAP_SESSIONS_CTE, DAILY_MARKETING_CTE) + """SELECT CAST(date_trunc('month', date) AS DATE) AS month, channel,
       CAST(sum(cost) AS DECIMAL(22,2)) AS spend, CAST(sum(attribution_conversions) AS BIGINT) AS conversions,
       CASE WHEN sum(attribution_conversions) > 0 THEN CAST(sum(cost) AS DOUBLE) / sum(attribution_conversions) ELSE 0.0 END AS cac
FROM fdm GROUP BY 1, 2"""

SPEND_SESSION_RECONCILIATION_SQL = _with(GAP_SESSIONS_CTE, DAILY_MARKETING_CTE) + """SELECT channel,
       CAST(sum(reported_sessions) AS BIGINT) AS reported_sessions, CAST(sum(attribution_sessions) AS BIGINT) AS attribution_sessions,
       count(DISTINCT date) AS days,
       CASE WHEN sum(reported_sessions) > 0 THEN CAST(sum(attribution_sessions) AS DOUBLE) / sum(reported_sessions) END AS observed_share
FROM fdm GROUP BY channel"""

ATTRIBUTION_COVERAGE_MONTHLY_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE) + """SELECT CAST(date_trunc('month', purchase_at) AS DATE) AS month,
       count(*) AS orders, count(session_id) AS matched_orders, CAST(count(session_id) AS DOUBLE) / count(*) AS matched_share,
       CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE session_id IS NOT NULL), 0) AS DECIMAL(30,2)) AS matched_revenue
FROM fo GROUP BY 1"""

DAILY_REVENUE_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE) + """SELECT CAST(purchase_at AS DATE) AS date, count(*) AS orders,
       CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue, count(session_id) AS attributed_orders,
       CAST(coalesce(sum(revenue) FILTER (WHERE session_id IS NOT NULL), 0) AS DECIMAL(30,2)) AS attributed_revenue
FROM fo GROUP BY 1"""

SHARED_RAW_SESSIONS_SQL = """
SELECT session_id, count(DISTINCT user_id) AS users, count(DISTINCT event_id) AS events FROM web_events
WHERE session_id IS NOT NULL AND user_id IS NOT NULL GROUP BY session_id HAVING count(DISTINCT user_id) >= 2
"""

STAGE_SHOP_ORDERS_SQL = f"""
WITH p AS (
  SELECT *,
    (trim(coalesce(order_purchase_timestamp, '')) <> '' AND try_strptime(trim(order_purchase_timestamp), {TS_FORMAT}) IS NULL)
    OR (trim(coalesce(order_approved_at, '')) <> '' AND try_strptime(trim(order_approved_at), {TS_FORMAT}) IS NULL)
    OR (trim(coalesce(order_delivered_carrier_date, '')) <> '' AND try_strptime(trim(order_delivered_carrier_date), {TS_FORMAT}) IS NULL)
    OR (trim(coalesce(order_delivered_customer_date, '')) <> '' AND try_strptime(trim(order_delivered_customer_date), {TS_FORMAT}) IS NULL)
    OR (trim(coalesce(order_estimated_delivery_date, '')) <> '' AND try_strptime(trim(order_estimated_delivery_date), {TS_FORMAT}) IS NULL)
    AS bad
  FROM shop_orders
)
SELECT order_id, customer_id, order_status AS status,
       try_strptime(trim(order_purchase_timestamp), {TS_FORMAT}) AS purchase_at,
       try_strptime(trim(order_approved_at), {TS_FORMAT}) AS approved_at,
       try_strptime(trim(order_delivered_carrier_date), {TS_FORMAT}) AS delivered_carrier_at,
       try_strptime(trim(order_delivered_customer_date), {TS_FORMAT}) AS delivered_customer_at,
       try_strptime(trim(order_estimated_delivery_date), {TS_FORMAT}) AS estimated_delivery_at
FROM p WHERE NOT bad
"""

VALIDATE_WEB_EVENTS_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY event_id) AS k FROM web_events),
r AS (
  SELECT event_id,
    CASE WHEN timestamp IS NULL THEN 'null_timestamp'
         WHEN user_id IS NULL THEN 'null_user'
         WHEN session_id IS NULL THEN 'null_session'
         WHEN event_type IS NULL OR event_type NOT IN ('page_view', 'add_to_cart', 'checkout_start', 'order_placed')
           THEN 'unknown_event_type'
         WHEN k > 1 THEN 'repeated' END AS reason
  FROM n
)
SELECT event_id, reason FROM r WHERE reason IS NOT NULL
"""

VERIFY_RAW_DATA_SQL = _with(_BUYERS_CTE) + """,
ev AS (SELECT count(*) AS total_web_events, count(*) FILTER (WHERE page_url = '/home') AS home_views,
              count(*) FILTER (WHERE event_type = 'order_placed') AS orders_placed FROM web_events),
o AS (SELECT count(*) AS total_orders FROM shop_orders),
g AS (SELECT count(*) AS total_ab_assignments,
             CASE WHEN count(ab_group) > 0 THEN CAST(count(*) FILTER (WHERE ab_group = 'control') AS DOUBLE) / count(ab_group) END
               AS control_share FROM ab_test_groups),
b AS (SELECT (SELECT count(*) FROM web) AS web_buyers, (SELECT count(*) FROM real) AS real_buyers,
             (SELECT count(*) FROM web WHERE user_id IN (SELECT customer_unique_id FROM real)) AS matching_buyers)
SELECT o.total_orders, ev.total_web_events, g.total_ab_assignments, ev.home_views, ev.orders_placed,
       CASE WHEN ev.home_views > 0 THEN 100.0 * ev.orders_placed / ev.home_views ELSE 0.0 END AS conversion_rate_pct,
       b.web_buyers, b.real_buyers, b.matching_buyers, b.web_buyers = b.matching_buyers AS buyers_pass,
       g.control_share, coalesce(g.control_share > 0.48 AND g.control_share < 0.52, false) AS balance_pass
FROM o, ev, g, b"""

SORT_WEB_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY timestamp ASC NULLS LAST, event_id) AS position, * FROM web_events
"""

# Queries whose result, once the whole input is processed, equals another query's.
STREAMING_DAILY_CHANNEL_SESSIONS_SQL = DAILY_CHANNEL_SESSIONS_SQL
STREAMING_SESSIONIZATION_SQL = _with(GAP_SESSIONS_CTE) + "SELECT * EXCLUDE (session_id) FROM fs"
STREAMING_EVENT_DEDUPE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY timestamp) AS rn FROM web_events WHERE timestamp IS NOT NULL
) WHERE rn = 1
"""
STREAMING_AB_CONVERSIONS_SQL = _with(GAP_SESSIONS_CTE, ARMS_CTE, ARM_SUMMARY_CTE) + """SELECT ab_group,
       CAST(visitors AS BIGINT) AS visitors, CAST(conversions AS BIGINT) AS conversions,
       CAST(conversions AS DOUBLE) / visitors AS conversion_rate FROM arm_summary"""
INCREMENTAL_FACT_SESSIONS_SQL = FACT_SESSIONS_SQL
INCREMENTAL_DAILY_MARKETING_SQL = FACT_DAILY_MARKETING_SQL
UPSERT_DIM_CUSTOMERS_SQL = DIM_CUSTOMERS_SQL

ATTRIBUTION_COMPARISON_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE) + """,
first_s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start_at, session_id) AS rn FROM fs
  ) WHERE rn = 1
),
ft AS (
  SELECT fo.order_id, fo.revenue,
         coalesce(CASE WHEN f.session_start_at <= fo.purchase_at THEN f.traffic_source END, 'Direct/Unknown') AS channel
  FROM fo LEFT JOIN first_s f ON fo.customer_unique_id = f.user_id
),
lt AS (
  SELECT order_id, revenue, coalesce(traffic_source, 'Direct/Unknown') AS channel FROM (
    SELECT fo.order_id, fo.revenue, s.traffic_source,
           row_number() OVER (PARTITION BY fo.order_id ORDER BY s.session_start_at DESC NULLS LAST, s.session_id) AS rn
    FROM fo LEFT JOIN fs s ON fo.customer_unique_id = s.user_id AND s.session_start_at <= fo.purchase_at
  ) WHERE rn = 1
),
credits AS (
  SELECT 'session_match' AS rule, traffic_source AS channel, revenue FROM fo
  UNION ALL SELECT 'first_touch', channel, revenue FROM ft
  UNION ALL SELECT 'last_touch', channel, revenue FROM lt
)
SELECT channel,
       count(*) FILTER (WHERE rule = 'session_match') AS session_match_orders,
       CAST(coalesce(sum(revenue) FILTER (WHERE rule = 'session_match'), 0) AS DECIMAL(30,2)) AS session_match_revenue,
       count(*) FILTER (WHERE rule = 'first_touch') AS first_touch_orders,
       CAST(coalesce(sum(revenue) FILTER (WHERE rule = 'first_touch'), 0) AS DECIMAL(30,2)) AS first_touch_revenue,
       count(*) FILTER (WHERE rule = 'last_touch') AS last_touch_orders,
       CAST(coalesce(sum(revenue) FILTER (WHERE rule = 'last_touch'), 0) AS DECIMAL(30,2)) AS last_touch_revenue
FROM credits GROUP BY channel"""


def _null_count_sql() -> str:
    from growthlens.schemas import RAW

    parts = [
        f"SELECT '{table}' AS relation, '{col}' AS column_name, count(*) FILTER (WHERE \"{col}\" IS NULL) AS null_rows, "
        f"count(*) AS total_rows FROM {table}"
        for table, schema in RAW.items()
        for col in schema.fieldNames()
    ]
    return "\nUNION ALL ".join(parts)


NULL_COUNT_REPORT_SQL = _null_count_sql()

FUNNEL_BY_CHANNEL_DEVICE_SQL = _with(GAP_SESSIONS_CTE) + """,
c AS (
  SELECT traffic_source, device,
         count(*) FILTER (WHERE page_views > 0) AS s1,
         count(*) FILTER (WHERE page_views > 0 AND add_to_carts > 0) AS s2,
         count(*) FILTER (WHERE page_views > 0 AND add_to_carts > 0 AND checkouts > 0) AS s3,
         count(*) FILTER (WHERE page_views > 0 AND add_to_carts > 0 AND checkouts > 0 AND is_converted = 1) AS s4
  FROM fs GROUP BY traffic_source, device
),
steps AS (
  SELECT traffic_source, device, 1 AS step, 'view' AS step_name, s1 AS sessions, NULL::BIGINT AS prev FROM c
  UNION ALL SELECT traffic_source, device, 2, 'cart', s2, s1 FROM c
  UNION ALL SELECT traffic_source, device, 3, 'checkout', s3, s2 FROM c
  UNION ALL SELECT traffic_source, device, 4, 'order', s4, s3 FROM c
)
SELECT traffic_source, device, CAST(step AS INTEGER) AS step, step_name, sessions,
       CASE WHEN prev > 0 THEN 1.0 - CAST(sessions AS DOUBLE) / prev END AS dropoff FROM steps"""

# Exported rows equal the marts' rows; ingested rows equal the source tables' rows.
EXPORT_MARTS_CSV_SQL = f"SELECT mart AS table_name, row_count AS rows FROM ({STAR_SCHEMA_ROW_COUNTS_SQL})"


def _ingest_sql() -> str:
    from growthlens.schemas import RAW

    return "\nUNION ALL ".join(f"SELECT '{t.upper()}' AS table_name, count(*) AS rows FROM {t}" for t in RAW)


INGEST_CSV_DIRECTORY_SQL = _ingest_sql()

CHANNEL_FIRST_TOUCH_LTV_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE) + """,
ltv AS (SELECT customer_unique_id, count(*) AS n, sum(revenue) AS r FROM fo GROUP BY customer_unique_id),
first_s AS (
  SELECT user_id, traffic_source FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start_at, session_id) AS rn FROM fs
  ) WHERE rn = 1
),
j AS (
  SELECT CASE WHEN f.user_id IS NULL THEN 'Direct/Unknown' ELSE coalesce(f.traffic_source, 'Direct/Unknown') END AS channel,
         ltv.n, ltv.r
  FROM ltv LEFT JOIN first_s f ON ltv.customer_unique_id = f.user_id
)
SELECT channel, count(*) AS buyers, CAST(sum(n) AS BIGINT) AS orders, CAST(sum(r) AS DECIMAL(30,2)) AS revenue,
       CAST(sum(r) AS DOUBLE) / count(*) AS revenue_per_buyer
FROM j GROUP BY channel"""

WEEKLY_COHORT_RETENTION_SQL = _with(GAP_SESSIONS_CTE, ORDERS_CTE) + """,
wk AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('week', CAST(purchase_at AS DATE)) AS DATE) AS week FROM fo),
coh AS (SELECT customer_unique_id, min(week) AS cohort_week FROM wk GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_buyers FROM coh GROUP BY 1),
act AS (
  SELECT coh.cohort_week, CAST(date_diff('day', coh.cohort_week, wk.week) / 7 AS INTEGER) AS week_offset,
         count(*) AS active_buyers
  FROM wk JOIN coh USING (customer_unique_id) GROUP BY 1, 2
)
SELECT act.cohort_week, act.week_offset, sizes.cohort_buyers, act.active_buyers,
       CAST(act.active_buyers AS DOUBLE) / sizes.cohort_buyers AS retention
FROM act JOIN sizes USING (cohort_week)"""

AB_TEST_SEQUENTIAL_BY_DAY_SQL = _with(GAP_SESSIONS_CTE, ARMS_CTE) + """,
daily AS (
  SELECT CAST(s.session_start_at AS DATE) AS date, a.ab_group, count(*) AS v, sum(s.is_converted) AS c
  FROM fs s JOIN arms a ON s.user_id = a.customer_unique_id GROUP BY 1, 2
),
grid AS (SELECT d.date, g.ab_group FROM (SELECT DISTINCT date FROM daily) d, (SELECT DISTINCT ab_group FROM daily) g),
cum AS (
  SELECT grid.date, grid.ab_group,
         sum(coalesce(v, 0)) OVER (PARTITION BY grid.ab_group ORDER BY grid.date) AS visitors,
         sum(coalesce(c, 0)) OVER (PARTITION BY grid.ab_group ORDER BY grid.date) AS conversions
  FROM grid LEFT JOIN daily USING (date, ab_group)
),
cum_nonzero AS (SELECT * FROM cum WHERE visitors > 0),""" + _ztest_select("cum_nonzero", by="date")

CUSTOMER_TIMELINE_SQL = f"""
WITH so AS ({STAGE_SHOP_ORDERS_SQL}),
a AS (
  SELECT user_id AS customer_unique_id, timestamp AS activity_at, 'web' AS feed, event_type AS activity, event_id AS reference_id
  FROM (SELECT DISTINCT * FROM web_events) WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
  UNION ALL
  SELECT c.customer_unique_id, m.t, 'order', m.activity, m.order_id
  FROM (
    SELECT customer_id, order_id, purchase_at AS t, 'purchased' AS activity FROM so
    UNION ALL SELECT customer_id, order_id, approved_at, 'approved' FROM so
    UNION ALL SELECT customer_id, order_id, delivered_carrier_at, 'shipped' FROM so
    UNION ALL SELECT customer_id, order_id, delivered_customer_at, 'delivered' FROM so
  ) m JOIN shop_customers c USING (customer_id) WHERE m.t IS NOT NULL
)
SELECT customer_unique_id,
       row_number() OVER (PARTITION BY customer_unique_id ORDER BY activity_at, feed, activity, reference_id) AS position,
       activity_at, feed, activity, reference_id FROM a
"""

SEGMENT_MIGRATION_SQL = f"""
WITH o AS (
  SELECT customer_id, order_status, try_strptime(order_purchase_timestamp, {TS_FORMAT}) AS t FROM shop_orders
),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM o
),
d AS (
  SELECT c.customer_unique_id AS person, CAST(o.t AS DATE) AS day FROM o JOIN shop_customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND o.t IS NOT NULL
),
ends AS (
  SELECT m.month, e.which, d.person, count(*) AS n, date_diff('day', max(d.day), CAST(e.day AS DATE)) AS recency
  FROM months m, LATERAL (VALUES ('now', last_day(m.month)), ('before', m.month - INTERVAL 1 DAY)) e(which, day)
  JOIN d ON d.day <= e.day GROUP BY m.month, e.which, e.day, d.person
),
seg AS (
  SELECT *, CASE WHEN recency <= 90 AND n >= 3 THEN 'VIP' WHEN recency <= 180 THEN 'Active' ELSE 'Churned' END AS segment FROM ends
)
SELECT a.month, coalesce(b.segment, 'New') AS from_segment, a.segment AS to_segment, count(*) AS people
FROM (SELECT * FROM seg WHERE which = 'now') a
LEFT JOIN (SELECT * FROM seg WHERE which = 'before') b ON a.month = b.month AND a.person = b.person
GROUP BY 1, 2, 3
"""

EXPERIMENT_POWER_SQL = _with(GAP_SESSIONS_CTE, ARMS_CTE, ARM_SUMMARY_CTE) + """,
r AS (
  SELECT CAST(visitors AS BIGINT) AS n, CAST(conversions AS DOUBLE) / visitors AS a, CAST(0.004 AS DOUBLE) AS lift
  FROM arm_summary WHERE ab_group = 'control'
),
t AS (SELECT *, a + lift AS b, (a + a + lift) / 2 AS m FROM r)
SELECT n AS control_visitors, a AS control_rate, lift, b AS target_rate,
       CASE WHEN b <= 1 THEN CAST(ceil(pow(1.959963984540054 * sqrt(greatest(2 * m * (1 - m), 0))
         + 0.8416212335729143 * sqrt(greatest(a * (1 - a) + b * (1 - b), 0)), 2) / (lift * lift)) AS BIGINT) END AS sessions_per_arm
FROM t"""

AB_TEST_REVENUE_SQL = _with(GAP_SESSIONS_CTE, ORDERS_ALL_ACCOUNTS_CTE, ARMS_CTE) + f""",
p AS (
  SELECT a.ab_group, CAST(coalesce(sum(fo.revenue), 0) AS DOUBLE) AS v
  FROM arms a LEFT JOIN fo USING (customer_unique_id) GROUP BY a.customer_unique_id, a.ab_group
),
s AS (
  SELECT count(*) FILTER (WHERE ab_group = 'control') AS nc, count(*) FILTER (WHERE ab_group = 'test') AS nt,
         avg(v) FILTER (WHERE ab_group = 'control') AS mc, avg(v) FILTER (WHERE ab_group = 'test') AS mt,
         var_samp(v) FILTER (WHERE ab_group = 'control') AS vc, var_samp(v) FILTER (WHERE ab_group = 'test') AS vt,
         count(*) AS n FROM p
),
e AS (SELECT *, mt - mc AS difference, sqrt(vc / nc + vt / nt) AS std_error FROM s WHERE nc > 0 AND nt > 0 AND nc + nt = n),
z AS (SELECT *, CASE WHEN std_error > 0 THEN difference / std_error END AS z_score FROM e),
q AS (SELECT *, {_p_value("z_score")} AS p_value FROM z)
SELECT nc AS control_people, nt AS test_people, mc AS control_revenue_per_person, mt AS test_revenue_per_person,
       difference, std_error, z_score, p_value, coalesce(p_value < 0.05, false) AS significant FROM q"""

SESSION_PAGE_FLOW_SQL = _with(GAP_SESSIONS_CTE) + """,
pages AS (
  SELECT sid, timestamp, event_id,
         regexp_replace(split_part(page_url, '?', 1), '^/(category|product)/.*$', '/\\1', 's') AS page FROM tagged
),
steps AS (
  SELECT lag(page) OVER w AS from_page, page AS to_page FROM pages WINDOW w AS (PARTITION BY sid ORDER BY timestamp, event_id)
  UNION ALL
  SELECT page, NULL FROM (
    SELECT page, row_number() OVER (PARTITION BY sid ORDER BY timestamp DESC, event_id DESC) AS rn FROM pages
  ) WHERE rn = 1
)
SELECT from_page, to_page, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps GROUP BY from_page, to_page"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH so AS ({STAGE_SHOP_ORDERS_SQL}),
f AS (
  SELECT order_id, sum(CAST(freight_value AS DECIMAL(10,2))) AS freight
  FROM (SELECT DISTINCT order_id, order_item_id, freight_value FROM order_items) GROUP BY order_id
),
o AS (
  SELECT c.customer_state AS state, f.freight,
         date_diff('day', CAST(purchase_at AS DATE), CAST(delivered_customer_at AS DATE)) AS days,
         date_diff('day', CAST(estimated_delivery_at AS DATE), CAST(delivered_customer_at AS DATE)) AS late
  FROM so LEFT JOIN shop_customers c USING (customer_id) LEFT JOIN f USING (order_id)
  WHERE status = 'delivered' AND purchase_at IS NOT NULL AND delivered_customer_at IS NOT NULL AND estimated_delivery_at IS NOT NULL
)
SELECT state, count(*) AS orders, count(*) FILTER (WHERE late > 0) AS late_orders,
       count(*) FILTER (WHERE late > 0) / count(*) AS late_share, avg(days) AS avg_delivery_days,
       avg(late) FILTER (WHERE late > 0) AS avg_late_days, coalesce(sum(freight), 0) AS freight
FROM o GROUP BY state
"""


def _staging_dictionary_sql() -> str:
    kept = "SELECT max(customer_id) AS customer_id FROM shop_customers GROUP BY customer_unique_id"
    relations = {
        "stg_orders": f"SELECT * FROM ({STAGE_SHOP_ORDERS_SQL})",
        "stg_customers": f"""SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip_code, customer_city AS city,
            customer_state AS state, md5(customer_unique_id) AS user_key FROM shop_customers JOIN ({kept}) USING (customer_id)""",
        "stg_items": "SELECT * FROM order_items",
        "stg_web_events": """SELECT event_id, user_id AS customer_unique_id, session_id, event_type, page_url,
            source AS traffic_source, device, timestamp AS event_at FROM web_events""",
        "stg_marketing_spend": """SELECT date AS spend_date, source AS channel, cost, sessions AS reported_sessions
            FROM marketing_spend""",
        "stg_ab_test_groups": "SELECT customer_unique_id, ab_group FROM ab_test_groups",
    }
    parts = [
        f"""SELECT '{name}' AS relation, name AS column_name, total AS total_rows, total - filled AS null_rows FROM (
          UNPIVOT (SELECT (SELECT count(*) FROM ({query})) AS total, count(COLUMNS(*)) FROM ({query}))
          ON COLUMNS(* EXCLUDE (total)) INTO NAME name VALUE filled)"""
        for name, query in relations.items()
    ]
    union = "\nUNION ALL ".join(parts)
    return f"""SELECT relation, column_name,
       CASE WHEN column_name IN ('price', 'freight_value', 'cost') THEN 'decimal'
            WHEN column_name IN ('order_item_id', 'reported_sessions') THEN 'integer'
            WHEN column_name = 'spend_date' THEN 'date' WHEN column_name LIKE '%\\_at' ESCAPE '\\' THEN 'timestamp'
            ELSE 'text' END AS kind, total_rows, null_rows FROM ({union})"""


STAGING_DICTIONARY_SQL = _staging_dictionary_sql()

RECOVER_EVENT_USERS_SQL = """
WITH once AS (SELECT DISTINCT ON (event_id) * FROM web_events),
owners AS (
  SELECT session_id, min(user_id) AS owner FROM web_events
  WHERE session_id IS NOT NULL AND user_id IS NOT NULL GROUP BY session_id HAVING count(DISTINCT user_id) = 1
)
SELECT event_id, timestamp, coalesce(user_id, owner) AS user_id, session_id, event_type, page_url, source, device,
       user_id IS NULL AND owner IS NOT NULL AS recovered
FROM once LEFT JOIN owners USING (session_id)
"""

SCREEN_CRAWLER_TRAFFIC_SQL = f"""
WITH {GAP_SESSIONS_CTE},
crawlers AS (
  SELECT user_id FROM web_events WHERE timestamp IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
  HAVING count(DISTINCT hour(timestamp)) = 24 AND NOT coalesce(bool_or(event_type = 'order_placed'), false)
),
marked AS (SELECT *, user_id IN (SELECT user_id FROM crawlers) AS crawler FROM fs)
SELECT traffic_source, count(*) AS sessions, count(*) FILTER (WHERE crawler) AS crawler_sessions,
       avg(is_converted) AS conversion_rate, avg(is_converted) FILTER (WHERE NOT crawler) AS screened_conversion_rate
FROM marked GROUP BY traffic_source
"""

ACTIVE_VISITORS_SQL = """
WITH seen AS (
  SELECT DISTINCT CAST(timestamp AS DATE) AS date, user_id FROM web_events WHERE timestamp IS NOT NULL AND user_id IS NOT NULL
),
days AS (SELECT DISTINCT date FROM seen)
SELECT d.date, count(DISTINCT user_id) FILTER (WHERE s.date = d.date) AS daily,
       count(DISTINCT user_id) FILTER (WHERE s.date > d.date - 7) AS weekly, count(DISTINCT user_id) AS monthly
FROM days d JOIN seen s ON s.date <= d.date AND s.date > d.date - 30
GROUP BY d.date
"""

CHANNEL_PAYBACK_SQL = _with(GAP_SESSIONS_CTE, ORDERS_ALL_ACCOUNTS_CTE) + """,
o AS (
  SELECT customer_unique_id AS person, purchase_at, revenue,
         12 * year(purchase_at) + month(purchase_at) AS month FROM fo
),
first_order AS (SELECT person, min(purchase_at) AS first_at, min(month) AS cohort FROM o GROUP BY person),
first_session AS (SELECT DISTINCT ON (user_id) * FROM fs ORDER BY user_id, session_start_at, session_id),
buyer AS (
  SELECT person, cohort,
         coalesce(CASE WHEN session_start_at <= first_at THEN traffic_source END, 'Direct/Unknown') AS channel
  FROM first_order LEFT JOIN first_session ON user_id = person
),
spent AS (
  SELECT 12 * year(date) + month(date) AS cohort, source AS channel,
         sum(coalesce(CAST(cost AS DECIMAL(20,2)), 0)) AS spend
  FROM marketing_spend GROUP BY ALL
),
keys AS (SELECT cohort, channel FROM buyer UNION SELECT cohort, channel FROM spent),
grid AS (
  SELECT cohort, channel, unnest(range(0, (SELECT max(month) FROM o) - cohort + 1)) AS n FROM keys
)
SELECT make_date((cohort - 1) // 12, (cohort - 1) % 12 + 1, 1) AS cohort_month, channel, CAST(n AS INTEGER) AS months_since,
       (SELECT count(*) FROM buyer b WHERE b.cohort = g.cohort AND b.channel = g.channel) AS buyers,
       CAST(coalesce(spend, 0) AS DECIMAL(30,2)) AS spend,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(30,2)) AS revenue,
       CASE WHEN spend > 0 THEN CAST(coalesce(r.revenue, 0) AS DOUBLE) / CAST(spend AS DOUBLE) END AS payback
FROM grid g LEFT JOIN spent USING (cohort, channel)
LEFT JOIN (
  SELECT g2.cohort, g2.channel, g2.n, sum(o.revenue) AS revenue
  FROM grid g2 JOIN buyer b ON b.cohort = g2.cohort AND b.channel = g2.channel
  JOIN o ON o.person = b.person AND o.month <= g2.cohort + g2.n
  GROUP BY ALL
) r USING (cohort, channel, n)"""
