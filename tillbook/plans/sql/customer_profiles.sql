-- with: rfm_segments
SELECT * EXCLUDE (rfm_score)
FROM (SELECT customer_id, count(DISTINCT product_id) AS products, sum(quantity)::DOUBLE AS units FROM fact GROUP BY ALL)
JOIN rfm_segments USING (customer_id)
