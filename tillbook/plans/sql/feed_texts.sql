-- with: union_feeds
SELECT column_name, raw_value
FROM (SELECT product_name, purchase_location, customer_name, city FROM union_feeds)
UNPIVOT (raw_value FOR column_name IN (product_name, purchase_location, customer_name, city))
