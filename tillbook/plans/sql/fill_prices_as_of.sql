-- with: sheet_products
SELECT a.arrival_id, a.product_id,
       if(u.update_id IS NOT NULL, if(isnan(u.price), NULL, u.price), p.price) AS price,
       CASE WHEN u.update_id IS NOT NULL THEN 'update' WHEN p.product_id IS NOT NULL THEN 'catalog' ELSE 'unknown' END
           AS price_origin,
       u.update_id
FROM feed_arrivals a
LEFT JOIN product_updates u ON u.product_id = a.product_id AND u.changed_at <= a.received_at
LEFT JOIN sheet_products p ON p.product_id = a.product_id
WHERE a.price IS NULL OR isnan(a.price)
QUALIFY row_number() OVER (PARTITION BY a.arrival_id ORDER BY u.changed_at DESC, u.update_id DESC) = 1
