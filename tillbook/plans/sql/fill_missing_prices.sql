-- with: union_feeds, sheet_products
SELECT r.source, r.transaction_id, r.product_id, coalesce(r.price, p.price) AS price,
       CASE WHEN r.price IS NOT NULL THEN 'own' WHEN p.price IS NOT NULL THEN 'catalog' ELSE 'missing' END
           AS price_origin
FROM union_feeds r
LEFT JOIN sheet_products p USING (product_id)
