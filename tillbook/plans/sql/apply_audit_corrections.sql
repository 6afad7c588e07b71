-- with: match_product_names, fact, category_spellings
WITH kept AS (
    SELECT * FROM fact
    QUALIFY transaction_id IS NULL OR row_number() OVER (
        PARTITION BY transaction_id, customer_id, customer_name, product_id, product_name, category, price, quantity,
                     discount, transaction_date, payment_method, purchase_location, city, email_masked, phone_masked
        ORDER BY source
    ) = 1
), corrected AS (
    SELECT k.*, coalesce(m.catalog_name, k.product_name) AS new_name,
           coalesce(c.standard, if(p.category IN (SELECT standard FROM category_spellings), p.category, k.category))
               AS new_category,
           if(k.price <= 0 OR p.price > 0 AND (k.price >= p.price * 5 OR k.price * 5 <= p.price),
              coalesce(p.price, k.price), k.price) AS new_price,
           new_price * quantity * (1 - discount) * 100 AS new_cents
    FROM kept k
    LEFT JOIN sheet_products p USING (product_id)
    LEFT JOIN category_spellings c ON c.spelling = p.category
    LEFT JOIN match_product_names m ON m.product_name = k.product_name
)
SELECT source, transaction_id, customer_id, product_id, new_name AS product_name, new_category AS category,
       new_price AS price, quantity, discount, transaction_date, cents / 100 AS revenue_before,
       if(abs(new_cents) < 1e18, round_even(new_cents, 0) / 100, NULL) AS revenue,
       concat_ws(',', if(new_category IS DISTINCT FROM c.category, 'category', NULL),
                 if(new_price IS DISTINCT FROM c.price, 'price', NULL),
                 if(new_name IS DISTINCT FROM c.product_name, 'product_name', NULL)) AS corrections
FROM corrected c
