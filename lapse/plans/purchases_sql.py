"""Reference SQL (DuckDB dialect) for purchase cycles, waits for the next order, retention cohorts and cart intent, order by order."""

_PAID = """
paid AS (
    SELECT customer_id, created_at, total FROM shop_orders
    WHERE payment_status = 'paid' AND customer_id IS NOT NULL AND created_at IS NOT NULL
)"""

CHURN_CYCLES_SQL = f"""
WITH {_PAID},
gaps AS (
    SELECT *, epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at)) AS gap
    FROM paid
),
numbered AS (
    SELECT *, sum(CASE WHEN gap IS NULL OR gap > 45 * 86400000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY customer_id ORDER BY created_at ROWS UNBOUNDED PRECEDING)::INT AS cycle
    FROM gaps
),
cycles AS (
    SELECT customer_id, cycle, min(created_at) AS first_order_at, max(created_at) AS last_order_at,
           count(*)::BIGINT AS paid_orders, sum(total)::DOUBLE AS revenue
    FROM numbered GROUP BY customer_id, cycle
),
parted AS (
    SELECT *, lead(first_order_at) OVER (PARTITION BY customer_id ORDER BY cycle) AS next_at FROM cycles
)
SELECT customer_id, cycle, first_order_at, last_order_at, paid_orders, revenue,
       ((epoch_us(next_at) - epoch_us(last_order_at)) // 86400000000)::BIGINT AS lapse_days,
       CASE WHEN next_at IS NOT NULL THEN 'returned'
            WHEN last_order_at + INTERVAL 45 DAY > (SELECT max(created_at) FROM shop_orders) THEN 'open'
            ELSE 'churned' END AS outcome
FROM parted
"""

REPEAT_PURCHASE_COHORTS_SQL = f"""
WITH {_PAID},
firsts AS (SELECT customer_id, date_trunc('month', min(created_at))::DATE AS cohort_month FROM paid GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_customers FROM firsts GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, cohort_customers, unnest(range(
        datediff('month', cohort_month, (SELECT max(created_at) FROM shop_orders)::DATE) + 1))::INT AS months_since
    FROM sizes
)
SELECT g.cohort_month, g.months_since, any_value(g.cohort_customers) AS cohort_customers,
       count(DISTINCT p.customer_id)::BIGINT AS buyers,
       count(DISTINCT p.customer_id) / any_value(g.cohort_customers)::DOUBLE AS buyer_share, sum(p.total)::DOUBLE AS revenue
FROM grid g
LEFT JOIN (paid JOIN firsts USING (customer_id)) p
       ON p.cohort_month = g.cohort_month AND datediff('month', g.cohort_month, p.created_at::DATE) = g.months_since
GROUP BY g.cohort_month, g.months_since
"""

CART_INTENT_SQL = """
WITH clock AS (
    SELECT date_trunc('month', max(created_at)) - INTERVAL 1 MONTH - INTERVAL 1 DAY AS t FROM shop_orders
),
ev AS (
    SELECT event_id,
           arg_min(customer_id, received_at) FILTER (customer_id IS NOT NULL) AS customer_id,
           arg_min(product_id, received_at) FILTER (product_id IS NOT NULL) AS product_id,
           arg_min(event_type, received_at) FILTER (event_type IS NOT NULL) AS event_type,
           arg_min(event_time, received_at) FILTER (event_time IS NOT NULL) AS event_time
    FROM session_events GROUP BY event_id
),
known AS (SELECT ev.* FROM ev, clock WHERE event_time <= t AND customer_id IS NOT NULL AND product_id IS NOT NULL),
adds AS (
    SELECT customer_id, product_id, max(event_time) AS added_at FROM known WHERE event_type = 'add_to_cart'
    GROUP BY customer_id, product_id
),
judged AS (
    SELECT a.*,
           EXISTS (FROM shop_orders o JOIN order_items i USING (order_id) JOIN product_variants v USING (variant_id), clock
                   WHERE o.customer_id = a.customer_id AND v.product_id = a.product_id AND o.payment_status = 'paid'
                     AND o.created_at >= a.added_at AND o.created_at <= t) AS bought,
           EXISTS (FROM known k WHERE k.event_type = 'remove_from_cart' AND k.customer_id = a.customer_id
                     AND k.product_id = a.product_id AND k.event_time > a.added_at) AS removed
    FROM adds a
)
SELECT customer_id, count(*)::BIGINT AS carted_products, count(*) FILTER (bought)::BIGINT AS bought_products,
       count(*) FILTER (NOT bought AND NOT removed)::BIGINT AS open_products,
       ((epoch_us((SELECT t FROM clock)) - epoch_us(max(added_at) FILTER (NOT bought AND NOT removed))) // 86400000000)::BIGINT
           AS open_days
FROM judged GROUP BY customer_id
"""

REPURCHASE_CURVE_SQL = f"""
WITH {_PAID},
waits AS (
    SELECT created_at, lead(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS next_at FROM paid
),
lengths AS (
    SELECT (epoch_us(coalesce(next_at, (SELECT max(created_at) FROM shop_orders))) - epoch_us(created_at)) // 86400000000 AS days,
           count(next_at)::BIGINT AS bought, (count(*) - count(next_at))::BIGINT AS still_open
    FROM waits GROUP BY 1
),
counted AS (SELECT *, (sum(bought + still_open) OVER (ORDER BY days DESC))::BIGINT AS waiting FROM lengths)
SELECT days, waiting, bought, still_open, product(1 - bought / waiting) OVER (ORDER BY days) AS silent_share FROM counted
"""
