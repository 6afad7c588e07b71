-- with: sheet_products
WITH newest AS (
    SELECT product_id, product_name, category, if(isnan(price), NULL, price) AS price, changed_at
    FROM product_updates
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, if(product_id IN (SELECT product_id FROM sheet_products), 'updated', 'inserted') AS action FROM newest
UNION ALL
SELECT *, NULL, 'kept' FROM sheet_products ANTI JOIN newest USING (product_id)
