-- with: union_feeds
SELECT source,
       count(*) FILTER (price IS NULL) AS missing_prices,
       count(*) FILTER (quantity < 0) AS negative_quantities,
       count(*) FILTER (quantity = 0) AS zero_quantities,
       count(DISTINCT category) AS category_spellings,
       count(date_num) AS serial_dates,
       count(date_text) FILTER (date_num IS NULL) AS text_dates,
       count(date_ts) FILTER (date_num IS NULL AND date_text IS NULL) AS datetime_dates,
       count(DISTINCT transaction_id) FILTER (id_rows > 1) AS repeated_ids,
       count(*) FILTER (email IS NOT NULL OR phone IS NOT NULL) AS contact_rows
FROM (SELECT *, count(*) OVER (PARTITION BY source, transaction_id) AS id_rows FROM union_feeds)
GROUP BY source
