-- with: fact
WITH sales AS (
    SELECT *, date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM fact
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort
)
SELECT cohort, date_diff('month', cohort, transaction_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, sum(added_cents) / 100 AS revenue
FROM sales
JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
