-- with: fact
SELECT coalesce(sum(cents), 0) / 100 AS total_revenue,
       count(DISTINCT transaction_id) AS total_transactions,
       count(DISTINCT customer_id) AS total_customers,
       sum(cents) / 100 / count(cents) AS avg_order_value,
       avg(discount) AS avg_discount,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold
FROM fact
