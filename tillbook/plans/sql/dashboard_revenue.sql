-- with: core_kpis, revenue_by_city
SELECT 'cards' AS panel, '' AS key1, '' AS key2, metric, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM core_kpis) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'month', period, '', 'revenue', sum(added_cents) / 100 FROM fact WHERE period IS NOT NULL GROUP BY period
UNION ALL
SELECT 'city', city, '', 'revenue', total_revenue FROM revenue_by_city
