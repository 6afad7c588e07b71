-- with: fact
WITH keyed AS (
    SELECT *
    FROM (
        SELECT category, city, product_name, payment_method, purchase_location,
               customer_id::VARCHAR AS customer_id, period AS month, added_cents
        FROM (SELECT * FROM fact UNION ALL BY NAME SELECT NULL AS added_cents)
    )
    UNPIVOT INCLUDE NULLS (label FOR dimension IN (COLUMNS(* EXCLUDE (added_cents))))
)
SELECT dimension,
       count(DISTINCT label) AS group_count,
       coalesce(sum(added_cents) FILTER (label IS NOT NULL), 0) / 100 AS reported_revenue,
       count(added_cents) FILTER (label IS NULL) AS omitted_rows,
       coalesce(sum(added_cents) FILTER (label IS NULL), 0) / 100 AS omitted_revenue,
       coalesce(sum(added_cents), 0) / 100 AS total_revenue
FROM keyed
GROUP BY dimension
