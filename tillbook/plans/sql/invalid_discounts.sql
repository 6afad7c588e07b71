-- with: deduplicate_feeds, normalize_dates
SELECT source, transaction_id, customer_id, product_id, quantity, discount, transaction_date
FROM deduplicate_feeds s
JOIN normalize_dates d
  ON d.date_num IS NOT DISTINCT FROM s.date_num
 AND d.date_text IS NOT DISTINCT FROM s.date_text
 AND d.date_ts IS NOT DISTINCT FROM s.date_ts
WHERE payment_status = 'successful' AND quantity > 0 AND (discount < 0 OR discount > 1)
