-- with: fact
WITH monthly AS (
    SELECT product_name, year, month, sum(added_cents) / 100 AS revenue
    FROM fact
    WHERE product_name IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, lag(m.revenue) OVER (PARTITION BY m.product_name ORDER BY m.year, m.month) AS prev_revenue,
       y.revenue AS year_ago_revenue,
       (m.revenue - prev_revenue) / nullif(prev_revenue, 0) * 100 AS mom_pct,
       (m.revenue - y.revenue) / nullif(y.revenue, 0) * 100 AS yoy_pct
FROM monthly m
LEFT JOIN monthly y ON y.product_name = m.product_name AND y.year = m.year - 1 AND y.month = m.month
