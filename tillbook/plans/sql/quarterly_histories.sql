-- with: fact
SELECT *
FROM (
    SELECT unnest(['2024-01-01', '2024-04-01', '2024-07-01', '2024-10-01', '2025-01-01']::DATE[]) AS cutoff, *
    FROM fact
)
WHERE transaction_date < cutoff
