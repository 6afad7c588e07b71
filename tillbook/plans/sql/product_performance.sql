-- with: fact
SELECT product_name, sum(added_cents) / 100 AS total_revenue, sum(quantity)::BIGINT AS units_sold,
       count(transaction_id) AS transactions,
       row_number() OVER (ORDER BY sum(added_cents) DESC, product_name) AS position
FROM fact
WHERE product_name IS NOT NULL
GROUP BY product_name
