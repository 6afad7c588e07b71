-- with: fact
SELECT (SELECT count(*) FROM feed_rows) AS raw_rows,
       count(*) AS clean_rows,
       coalesce(sum(cents), 0) / 100 AS total_revenue,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_name) AS products,
       count(DISTINCT city) AS cities,
       min(transaction_date)::DATE AS first_date,
       max(transaction_date)::DATE AS last_date
FROM fact
