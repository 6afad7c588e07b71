-- with: feed_rows
SELECT source, payment_status, count(*) AS row_count,
       row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, payment_status) AS position
FROM feed_rows
WHERE payment_status IS NOT NULL
GROUP BY source, payment_status
