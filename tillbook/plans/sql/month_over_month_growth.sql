-- with: revenue_by_month
SELECT *, lag(revenue) OVER (ORDER BY year, month) AS prev_revenue,
       round_even((revenue - prev_revenue) / nullif(prev_revenue, 0) * 100 * 100, 0) / 100 AS growth_pct
FROM revenue_by_month
