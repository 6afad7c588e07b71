-- with: fact
SELECT panel, label, sum(added_cents) / 100 AS revenue,
       row_number() OVER (
           PARTITION BY panel ORDER BY if(panel IN ('category', 'city', 'product'), sum(added_cents), 0) DESC, label
       ) AS position
FROM (
    SELECT category, city, payment_method AS payment, purchase_location AS channel, period AS month,
           product_name AS product, added_cents
    FROM fact
)
UNPIVOT (label FOR panel IN (COLUMNS(* EXCLUDE (added_cents))))
GROUP BY panel, label
QUALIFY panel <> 'product' OR position <= 5
