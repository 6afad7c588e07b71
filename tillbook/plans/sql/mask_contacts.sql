-- with: feed_rows
SELECT source, transaction_id, customer_id, sha256(email)[:20] AS email_masked, sha256(phone)[:20] AS phone_masked
FROM feed_rows
