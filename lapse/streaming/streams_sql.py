"""Reference SQL (DuckDB dialect) for the final state of each streaming job over the whole table."""

SESSION_EVENT_INGEST_SQL = """
SELECT DISTINCT ON (event_id) event_id, customer_id, event_time, event_type, product_id, received_at
FROM session_events ORDER BY event_id, received_at
"""

STREAMING_EVENT_FUNNEL_SQL = """
WITH ev AS (
    SELECT arg_min(customer_id, received_at) FILTER (customer_id IS NOT NULL) AS customer_id,
           arg_min(event_time, received_at) FILTER (event_time IS NOT NULL) AS event_time,
           arg_min(event_type, received_at) FILTER (event_type IS NOT NULL) AS event_type
    FROM session_events GROUP BY event_id
)
SELECT customer_id, event_time::DATE AS event_date,
       count(*) FILTER (WHERE event_type = 'product_view')::BIGINT AS product_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart')::BIGINT AS add_to_cart,
       count(*) FILTER (WHERE event_type = 'begin_checkout')::BIGINT AS checkouts,
       count(*) FILTER (WHERE event_type = 'search')::BIGINT AS search_count,
       count(*)::BIGINT AS all_events
FROM ev WHERE customer_id IS NOT NULL GROUP BY customer_id, event_time::DATE
"""

STREAMING_ORDER_ACTIVITY_SQL = """
SELECT customer_id, count(*)::BIGINT AS all_orders,
       count(*) FILTER (WHERE payment_status = 'paid')::BIGINT AS paid_orders,
       count(*) FILTER (WHERE payment_status = 'failed')::BIGINT AS failed_orders,
       (sum(total) FILTER (WHERE payment_status = 'paid'))::DOUBLE AS paid_revenue,
       max(created_at) FILTER (WHERE payment_status = 'paid') AS last_paid_at
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAMING_SESSION_ACTIVITY_SQL = """
SELECT customer_id, count(*)::BIGINT AS total_sessions, max(started_at) AS last_session_at,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS avg_session_duration
FROM sessions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
