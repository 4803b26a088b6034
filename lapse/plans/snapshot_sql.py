"""Reference SQL (DuckDB dialect) for the clock, cohort and label plans.

Each constant computes the same rows as the plan of the same name over views
named after the source tables; tests run both and compare. ``CLOCK_CTE`` is
the shared prefix that derives the cutoff T and the window end H.
"""

CLOCK_CTE = """
WITH clock AS (
    SELECT latest_order_at,
           t,
           t + INTERVAL 45 DAY AS h,
           (t + INTERVAL 45 DAY) <= latest_order_at AS observed
    FROM (
        SELECT max(created_at) AS latest_order_at,
               date_trunc('month', max(created_at)) - INTERVAL 1 MONTH - INTERVAL 1 DAY AS t
        FROM shop_orders
    )
)"""

SNAPSHOT_CLOCK_SQL = CLOCK_CTE + """
SELECT latest_order_at, t AS cutoff_at, h AS horizon_end FROM clock
"""

ELIGIBLE_CUSTOMERS_SQL = CLOCK_CTE + """
SELECT DISTINCT o.customer_id
FROM shop_orders o, clock
WHERE o.payment_status = 'paid' AND o.created_at <= clock.t AND o.customer_id IS NOT NULL
"""

COHORT_CTE = CLOCK_CTE + """,
cohort AS (
    SELECT c.customer_id, c.acquisition_channel, c.country, c.created_at AS customer_created_at,
           c.is_email_verified, c.marketing_opt_in
    FROM customers c, clock
    WHERE c.created_at <= clock.t
      AND c.customer_id IN (
          SELECT o.customer_id FROM shop_orders o, clock k
          WHERE o.payment_status = 'paid' AND o.created_at <= k.t AND o.customer_id IS NOT NULL)
),
window_orders AS (
    SELECT o.customer_id, count(*) AS horizon_orders
    FROM shop_orders o, clock
    WHERE o.payment_status = 'paid' AND o.created_at > clock.t AND o.created_at <= clock.h
      AND o.customer_id IS NOT NULL
    GROUP BY o.customer_id
),
labels AS (
    SELECT c.customer_id,
           CASE WHEN NOT clock.observed THEN NULL
                WHEN coalesce(w.horizon_orders, 0) = 0 THEN 1 ELSE 0 END::INTEGER AS churn_label
    FROM cohort c CROSS JOIN clock LEFT JOIN window_orders w USING (customer_id)
)"""

CHURN_COHORT_SQL = COHORT_CTE + """
SELECT * FROM cohort
"""

HORIZON_ORDERS_SQL = COHORT_CTE + """
SELECT customer_id, horizon_orders FROM window_orders
"""

CHURN_LABELS_SQL = COHORT_CTE + """
SELECT * FROM labels
"""

RFM_SNAPSHOT_SQL = COHORT_CTE + """,
hist AS (
    SELECT o.customer_id, count(*) AS total_orders, sum(o.total) AS total_revenue,
           max(o.created_at) AS last_order_at
    FROM shop_orders o, clock
    WHERE o.payment_status = 'paid' AND o.created_at <= clock.t
    GROUP BY o.customer_id
)
SELECT c.customer_id,
       floor((epoch_us(clock.t) - epoch_us(h.last_order_at)) / 86400000000.0)::BIGINT AS recency_days,
       h.total_orders::BIGINT AS total_orders,
       h.total_revenue::DOUBLE AS total_revenue,
       l.churn_label
FROM cohort c CROSS JOIN clock JOIN hist h USING (customer_id) JOIN labels l USING (customer_id)
"""

CLASS_BALANCE_SQL = COHORT_CTE + """
SELECT churn_label, count(*)::BIGINT AS customers,
       count(*) / (SELECT count(*) FROM labels)::DOUBLE AS share
FROM labels GROUP BY churn_label
"""

CHURN_RATE_BY_SEGMENT_SQL = COHORT_CTE + """,
lab AS (SELECT c.*, l.churn_label FROM cohort c JOIN labels l USING (customer_id) WHERE l.churn_label IS NOT NULL)
SELECT 'acquisition_channel' AS segment_type, acquisition_channel AS segment_value,
       count(*)::BIGINT AS customers, sum(churn_label)::BIGINT AS churned,
       sum(churn_label) / count(*)::DOUBLE AS churn_rate
FROM lab GROUP BY acquisition_channel
UNION ALL
SELECT 'country', country, count(*)::BIGINT, sum(churn_label)::BIGINT, sum(churn_label) / count(*)::DOUBLE
FROM lab GROUP BY country
"""

SIGNUP_COHORT_CHURN_SQL = COHORT_CTE + """
SELECT date_trunc('month', c.customer_created_at) AS signup_month, count(*)::BIGINT AS customers,
       sum(l.churn_label)::BIGINT AS churned, sum(l.churn_label) / count(*)::DOUBLE AS churn_rate
FROM cohort c JOIN labels l USING (customer_id)
WHERE l.churn_label IS NOT NULL
GROUP BY 1
"""
