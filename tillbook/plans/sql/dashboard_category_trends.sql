-- with: discount_impact
SELECT 'month_category' AS panel, period AS key1, category AS key2, 'revenue' AS metric, sum(added_cents) / 100 AS value
FROM fact
WHERE period IS NOT NULL AND category IS NOT NULL
GROUP BY period, category
UNION ALL
SELECT 'discount', category, '', unnest(['avg_discount_pct', 'total_revenue', 'total_transactions']),
       unnest([avg_discount_pct, total_revenue, total_transactions])
FROM discount_impact
