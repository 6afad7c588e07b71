-- with: feed_rows
SELECT source, transaction_id,
       count(*) FILTER (payment_status = 'failed') AS failed_rows,
       count(*) FILTER (payment_status = 'successful') AS successful_rows,
       successful_rows > 0 AS recovered,
       count(DISTINCT payment_method) AS methods_tried
FROM feed_rows
WHERE transaction_id IS NOT NULL AND payment_status IN ('failed', 'successful')
GROUP BY source, transaction_id
HAVING failed_rows > 0
