-- with: feed_texts
SELECT * FROM feed_texts
UNION ALL
SELECT 'product_name', product_name FROM product_details WHERE product_name IS NOT NULL
