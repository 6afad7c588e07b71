-- with: clean_transactions
SELECT source, unnest(['transaction_date', 'price']) AS column_name, unnest([undated, unpriced]) AS null_count
FROM (
    SELECT source, count(*) - count(transaction_date) AS undated, count(*) - count(price) AS unpriced
    FROM clean_transactions
    GROUP BY source
)
