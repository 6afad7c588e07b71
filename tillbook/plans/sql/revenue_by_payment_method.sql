-- with: fact
SELECT payment_method, sum(added_cents) / 100 AS revenue,
       round_even(sum(added_cents) / nullif(sum(sum(added_cents)) OVER (), 0) * 100 * 10, 0) / 10 AS share_pct
FROM fact
WHERE payment_method IS NOT NULL
GROUP BY payment_method
