-- Paid orders, paying customers and paid revenue per calendar month and country.
-- Orders of customers without a customers row are kept under a NULL country.
SELECT date_trunc('MONTH', o.created_at) AS month,
       c.country,
       count(*) AS paid_orders,
       count(DISTINCT o.customer_id) AS paying_customers,
       CAST(sum(o.total) AS DOUBLE) AS paid_revenue
FROM shop_orders o
LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE o.payment_status = 'paid' AND o.created_at IS NOT NULL
GROUP BY date_trunc('MONTH', o.created_at), c.country
