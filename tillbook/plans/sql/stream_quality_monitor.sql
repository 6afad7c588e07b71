-- with: feed_rows = arrived_rows, normalize_dates
SELECT source, date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (payment_status IS DISTINCT FROM 'successful') AS unsuccessful,
       count(*) FILTER (price IS NULL OR isnan(price)) AS missing_prices,
       count(*) FILTER (coalesce(quantity, 0) <= 0) AS bad_quantities,
       count(*) FILTER (coalesce(discount, -1) NOT BETWEEN 0 AND 1) AS bad_discounts,
       count(*) FILTER (d.transaction_date IS NULL) AS undated,
       count(*) FILTER (received_at > d.transaction_date + INTERVAL 168 HOURS) AS late
FROM feed_arrivals a
JOIN normalize_dates d
  ON d.date_num IS NOT DISTINCT FROM if(isnan(a.transaction_date.num), NULL, a.transaction_date.num)
 AND d.date_text IS NOT DISTINCT FROM a.transaction_date.text
 AND d.date_ts IS NOT DISTINCT FROM a.transaction_date.ts
GROUP BY ALL
