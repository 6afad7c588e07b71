-- with: clean_transactions
WITH RECURSIVE tokens AS (
    SELECT DISTINCT customer_id, kind, token
    FROM clean_transactions UNPIVOT (token FOR kind IN (email_masked, phone_masked))
    WHERE customer_id IS NOT NULL AND token <> sha256('')[:20]
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM tokens a JOIN tokens b USING (kind, token)
), reached(customer_id, relative) AS (
    SELECT DISTINCT customer_id, customer_id FROM clean_transactions WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = relative
)
SELECT customer_id, min(relative) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
