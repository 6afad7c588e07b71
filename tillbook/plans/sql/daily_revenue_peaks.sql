-- with: fact
WITH daily AS (
    SELECT city, transaction_date::DATE AS sale_date, sum(added_cents) AS cents
    FROM fact
    WHERE city IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.city, d.sale_date, d.cents / 100 AS revenue, coalesce(sum(e.cents), 0) / 100 / 28 AS baseline,
       coalesce(sum(e.cents) > 0 AND d.cents * 28 > 2 * sum(e.cents), false) AS is_peak
FROM daily d
LEFT JOIN daily e ON e.city = d.city AND d.sale_date - e.sale_date BETWEEN 1 AND 28
GROUP BY d.city, d.sale_date, d.cents
