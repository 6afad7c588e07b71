-- with: fact
SELECT year, month, count(*) AS row_count, sum(added_cents) / 100 AS revenue,
       count(DISTINCT day(transaction_date)) AS days_with_sales,
       count(*) FILTER (day(transaction_date) <= 12 AND day(transaction_date) <> month) AS swappable_rows,
       max(day(transaction_date)) <= 12 AS only_early_days,
       10 * count(*) < median(count(*)) OVER () AS is_thin
FROM fact
WHERE year IS NOT NULL
GROUP BY year, month
