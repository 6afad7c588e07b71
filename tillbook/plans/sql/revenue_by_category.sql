-- with: fact
SELECT category, sum(added_cents) / 100 AS total_revenue,
       row_number() OVER (ORDER BY sum(added_cents) DESC, category) AS position
FROM fact
WHERE category IS NOT NULL
GROUP BY category
