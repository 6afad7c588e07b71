-- with: clean_transactions
WITH visits AS (
    SELECT DISTINCT customer_id, transaction_date::DATE AS sale_date FROM clean_transactions WHERE sale_date IS NOT NULL
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap) AS max_gap,
       (SELECT max(sale_date) FROM visits) - max(sale_date) > max(gap) AS is_overdue
FROM (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap FROM visits)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) > 1
