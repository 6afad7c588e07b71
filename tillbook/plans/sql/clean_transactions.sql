-- with: valid_sales, normalize_dates, standardize_categories, clean_text_fields, sheet_products
SELECT s.transaction_id, s.customer_id, buyer.clean_value AS customer_name,
       s.product_id, product.clean_value AS product_name, c.category,
       coalesce(s.price, p.price) AS price, s.quantity, s.discount, d.transaction_date,
       s.payment_status, s.payment_method, channel.clean_value AS purchase_location, place.clean_value AS city,
       s.source, sha256(s.email)[:20] AS email_masked, sha256(s.phone)[:20] AS phone_masked
FROM valid_sales s
JOIN normalize_dates d
  ON d.date_num IS NOT DISTINCT FROM s.date_num
 AND d.date_text IS NOT DISTINCT FROM s.date_text
 AND d.date_ts IS NOT DISTINCT FROM s.date_ts
LEFT JOIN sheet_products p ON p.product_id = s.product_id
LEFT JOIN standardize_categories c ON c.source = s.source AND c.raw_category = s.category
LEFT JOIN clean_text_fields buyer ON buyer.column_name = 'customer_name' AND buyer.raw_value = s.customer_name
LEFT JOIN clean_text_fields product ON product.column_name = 'product_name' AND product.raw_value = s.product_name
LEFT JOIN clean_text_fields channel
  ON channel.column_name = 'purchase_location' AND channel.raw_value = s.purchase_location
LEFT JOIN clean_text_fields place ON place.column_name = 'city' AND place.raw_value = s.city
