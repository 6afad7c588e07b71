-- with: feed_rows = arrived_rows, fact
SELECT year, month, category, sum(added_cents) / 100 AS revenue, sum(quantity)::BIGINT AS units_sold,
       count(transaction_id) AS transactions
FROM fact
WHERE year IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
