-- with: histories = whole_history
SELECT cutoff, customer_id,
       max(max(transaction_date)) OVER (PARTITION BY cutoff) + INTERVAL 24 HOURS AS snapshot,
       max(transaction_date) AS last_purchase,
       (epoch_us(snapshot) - epoch_us(last_purchase)) // 86400000000 AS recency,
       count(transaction_id) AS frequency,
       sum(added_cents) AS spent_cents,
       spent_cents / 100 AS monetary
FROM histories
GROUP BY cutoff, customer_id
QUALIFY customer_id IS NOT NULL
