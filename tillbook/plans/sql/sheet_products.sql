SELECT product_id, product_name, category, if(isnan(price), NULL, price) AS price
FROM product_details
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no DESC) = 1
