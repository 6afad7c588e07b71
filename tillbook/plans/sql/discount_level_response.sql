-- with: fact
WITH levels AS (
    SELECT category, round_even(discount * 100, 0)::INT AS discount_pct, count(*) AS row_count,
           avg(quantity) AS avg_quantity, sum(cents) / 100 / count(cents) AS avg_revenue
    FROM fact
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT l.*, l.avg_revenue / nullif(base.avg_revenue, 0) AS revenue_index
FROM levels l
LEFT JOIN levels base ON base.category = l.category AND base.discount_pct = 0
