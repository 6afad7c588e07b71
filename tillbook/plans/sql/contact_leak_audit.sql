-- with: clean_transactions
WITH texts AS (
    SELECT source, customer_id, column_name, content
    FROM clean_transactions
    UNPIVOT (
        content FOR column_name IN (customer_name, product_name, category, payment_method, purchase_location, city)
    )
)
SELECT source, column_name, kind, count(*) AS row_count, count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, 'email' AS kind FROM texts WHERE regexp_matches(content, '[A-Za-z0-9]@[A-Za-z0-9]')
    UNION ALL
    SELECT *, 'phone' FROM texts WHERE regexp_matches(content, '[0-9]{10}')
)
GROUP BY ALL
