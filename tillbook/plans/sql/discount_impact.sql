-- with: fact
SELECT category, round_even(avg(discount) * 100 * 10, 0) / 10 AS avg_discount_pct,
       sum(added_cents) / 100 AS total_revenue, count(transaction_id) AS total_transactions
FROM fact
WHERE category IS NOT NULL
GROUP BY category
