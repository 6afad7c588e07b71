-- with: feed_rows = rows_before_and_after_arrivals, fact
WITH monthly AS (
    SELECT year, month,
           sum(added_cents) FILTER (source LIKE 'before %') / 100 AS revenue_before,
           sum(added_cents) FILTER (source LIKE 'after %') / 100 AS revenue
    FROM fact
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(revenue) OVER (ORDER BY year, month) AS prev_revenue,
       round_even((revenue - prev_revenue) / nullif(prev_revenue, 0) * 100 * 100, 0) / 100 AS growth_pct,
       CASE WHEN revenue_before IS NULL THEN 'new' WHEN revenue <> revenue_before THEN 'restated' ELSE 'same' END
           AS change
FROM monthly
