-- with: clean_transactions
WITH returned AS (
    SELECT r.source, r.transaction_id, r.customer_id, r.product_id, r.quantity, d.transaction_date::DATE AS return_date
    FROM deduplicate_feeds r
    JOIN normalize_dates d
      ON d.date_num IS NOT DISTINCT FROM r.date_num
     AND d.date_text IS NOT DISTINCT FROM r.date_text
     AND d.date_ts IS NOT DISTINCT FROM r.date_ts
    WHERE r.payment_status = 'successful' AND r.quantity < 0
), bought AS (
    SELECT customer_id, product_id, transaction_date::DATE AS sale_date, sum(quantity)::BIGINT AS sold_units
    FROM clean_transactions
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT r.*, sale_date, sold_units,
       CASE
           WHEN r.customer_id IS NULL OR r.product_id IS NULL OR return_date IS NULL THEN 'unknown'
           WHEN sale_date IS NULL THEN 'no_purchase'
           WHEN quantity + sold_units < 0 THEN 'excess'
           ELSE 'matched'
       END AS verdict
FROM returned r
ASOF LEFT JOIN bought b ON r.customer_id = b.customer_id AND r.product_id = b.product_id AND return_date >= sale_date
