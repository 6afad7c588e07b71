-- with: judged_rows
SELECT source, transaction_id, customer_id, product_id, payment_status, quantity, discount, reason
FROM judged_rows
WHERE reason IS NOT NULL
