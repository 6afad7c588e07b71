-- with: valid_sales, sheet_products
WITH judged AS (
    SELECT source, transaction_id, product_id, s.price, p.price AS list_price, if(p.price > 0, p.price, NULL) AS usable,
           CASE
               WHEN s.price <= 0 THEN 'not_positive'
               WHEN s.price >= usable * 5 THEN 'too_high'
               WHEN s.price * 5 <= usable THEN 'too_low'
           END AS issue,
           [if(abs(cents) < 1e18, round_even(cents, 0)::BIGINT, NULL)
            FOR cents IN [unit * quantity * (1 - discount) * 100 FOR unit IN [s.price, usable]]] AS cents
    FROM valid_sales s
    LEFT JOIN sheet_products p USING (product_id)
)
SELECT * EXCLUDE (usable, cents), (cents[1] - cents[2]) / 100 AS revenue_gap FROM judged WHERE issue IS NOT NULL
