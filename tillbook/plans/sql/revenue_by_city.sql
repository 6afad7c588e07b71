-- with: fact
SELECT city, sum(added_cents) / 100 AS total_revenue,
       row_number() OVER (ORDER BY sum(added_cents) DESC, city) AS position
FROM fact
WHERE city IS NOT NULL
GROUP BY city
