-- with: raw_texts = feed_and_catalog_texts, fact, rfm_segments, category_spellings
WITH details AS (
    SELECT 'customer_name' AS detail, customer_id AS id, customer_name AS value, transaction_date FROM fact
    UNION ALL SELECT 'city', customer_id, city, transaction_date FROM fact
    UNION ALL SELECT 'product_name', product_id, product_name, transaction_date FROM fact
    UNION ALL SELECT 'category', product_id, category, transaction_date FROM fact
), latest AS (
    SELECT detail, id, first(value ORDER BY transaction_date DESC NULLS LAST, value) AS value
    FROM details
    WHERE value IS NOT NULL
    GROUP BY detail, id
)
SELECT f.source, f.transaction_id, f.customer_id, f.product_id, f.transaction_date::DATE AS sale_date, f.quantity,
       f.cents / 100 AS revenue, buyer.value AS customer_name, town.value AS customer_city, s.segment,
       coalesce(tidy.clean_value, sold_name.value) AS product_name,
       coalesce(c.standard, p.category, sold_category.value) AS category, f.year, f.month, f.day_of_week
FROM fact f
LEFT JOIN rfm_segments s ON s.customer_id = f.customer_id
LEFT JOIN sheet_products p ON p.product_id = f.product_id
LEFT JOIN category_spellings c ON c.spelling = p.category
LEFT JOIN clean_text_fields tidy ON tidy.column_name = 'product_name' AND tidy.raw_value = p.product_name
LEFT JOIN latest buyer ON buyer.detail = 'customer_name' AND buyer.id = f.customer_id
LEFT JOIN latest town ON town.detail = 'city' AND town.id = f.customer_id
LEFT JOIN latest sold_name ON sold_name.detail = 'product_name' AND sold_name.id = f.product_id
LEFT JOIN latest sold_category ON sold_category.detail = 'category' AND sold_category.id = f.product_id
