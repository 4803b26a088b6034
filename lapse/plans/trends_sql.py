"""Reference SQL (DuckDB dialect) for the trend plans."""

from lapse.plans.snapshot_sql import COHORT_CTE

ACTIVITY_TREND_SQL = COHORT_CTE + """,
counts AS (
    SELECT s.customer_id,
           count(*) FILTER (WHERE s.started_at > clock.t - INTERVAL 30 DAY) AS recent_sessions,
           count(*) FILTER (WHERE s.started_at <= clock.t - INTERVAL 30 DAY) AS prior_sessions
    FROM sessions s, clock
    WHERE s.customer_id IS NOT NULL AND s.started_at > clock.t - INTERVAL 60 DAY AND s.started_at <= clock.t
    GROUP BY s.customer_id
)
SELECT c.customer_id,
       coalesce(recent_sessions, 0)::BIGINT AS recent_sessions,
       coalesce(prior_sessions, 0)::BIGINT AS prior_sessions,
       (coalesce(recent_sessions, 0) - coalesce(prior_sessions, 0))::BIGINT AS activity_change,
       sign(coalesce(recent_sessions, 0) - coalesce(prior_sessions, 0))::INTEGER AS trend_direction
FROM cohort c LEFT JOIN counts USING (customer_id)
"""

DECAYED_ACTIVITY_SQL = COHORT_CTE + """
SELECT c.customer_id,
       sum(power(0.5, ((epoch_us(clock.t) - epoch_us(o.created_at)) / 86400000000.0) / 30.0)) AS decayed_orders
FROM cohort c JOIN shop_orders o USING (customer_id), clock
WHERE o.payment_status = 'paid' AND o.created_at <= clock.t
GROUP BY c.customer_id
"""

ENGAGEMENT_CONSISTENCY_SQL = COHORT_CTE + """,
weeks AS (
    SELECT s.customer_id,
           count(DISTINCT floor((epoch_us(clock.t) - epoch_us(s.started_at)) / (7 * 86400000000.0)))
               AS active_weeks
    FROM sessions s, clock
    WHERE s.customer_id IS NOT NULL AND s.started_at > clock.t - INTERVAL 84 DAY AND s.started_at <= clock.t
    GROUP BY s.customer_id
)
SELECT c.customer_id, coalesce(active_weeks, 0)::BIGINT AS active_weeks,
       coalesce(active_weeks, 0) / 12.0 AS engagement_consistency
FROM cohort c LEFT JOIN weeks USING (customer_id)
"""
