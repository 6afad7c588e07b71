-- with: rfm_segments
SELECT segment, category, count(DISTINCT customer_id) AS customers, sum(added_cents) / 100 AS revenue,
       avg(discount) AS avg_discount,
       revenue / nullif(sum(sum(added_cents)) OVER (PARTITION BY segment) / 100, 0) AS revenue_share
FROM fact
JOIN rfm_segments USING (customer_id)
WHERE segment IS NOT NULL AND category IS NOT NULL
GROUP BY segment, category
