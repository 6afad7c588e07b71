-- with: fact
SELECT day_of_week, position, position > 5 AS is_weekend, sum(added_cents) / 100 AS revenue
FROM (
    SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS day_of_week,
           unnest(range(1, 8)) AS position
)
LEFT JOIN fact USING (day_of_week)
GROUP BY day_of_week, position
