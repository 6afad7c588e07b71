-- with: feed_rows
SELECT source,
       row_number() OVER (
           PARTITION BY source ORDER BY transaction_id, payment_status, customer_id, product_id, quantity
       ) AS position,
       transaction_id, payment_status, customer_id, product_id, quantity
FROM feed_rows
QUALIFY position <= 5
