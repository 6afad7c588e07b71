-- with: top_products
SELECT 'top_products' AS panel, product_name AS key1, '' AS key2,
       unnest(['revenue', 'units_sold', 'transactions']) AS metric,
       unnest([total_revenue, units_sold, transactions]) AS value
FROM top_products
UNION ALL
SELECT 'category', category, '', unnest(['revenue', 'units_sold', 'share_pct']), unnest([revenue, units, share])
FROM (
    SELECT category, sum(added_cents) / 100 AS revenue, sum(quantity) AS units,
           round_even(sum(added_cents) / nullif(sum(sum(added_cents)) OVER (), 0) * 100 * 10, 0) / 10 AS share
    FROM fact
    WHERE category IS NOT NULL
    GROUP BY category
)
