-- with: valid_sales, sheet_products, upsert_product_catalog
WITH refilled AS (
    SELECT s.product_id, p.price AS old_price, c.price AS new_price,
           [if(abs(cents) < 1e18, round_even(cents, 0)::BIGINT, 0)
            FOR cents IN [unit * quantity * (1 - discount) * 100 FOR unit IN [p.price, c.price]]] AS cents
    FROM valid_sales s
    LEFT JOIN sheet_products p USING (product_id)
    LEFT JOIN upsert_product_catalog c USING (product_id)
    WHERE s.price IS NULL AND p.price IS DISTINCT FROM c.price
)
SELECT product_id, old_price, new_price, count(*) AS row_count,
       sum(cents[1]) / 100 AS revenue_before, sum(cents[2]) / 100 AS revenue_after
FROM refilled
GROUP BY ALL
