-- with: clean_transactions
SELECT column_name,
       CASE
           WHEN column_name IN ('transaction_id', 'customer_id', 'product_id', 'quantity') THEN 'bigint'
           WHEN column_name IN ('price', 'discount') THEN 'double'
           WHEN column_name = 'transaction_date' THEN 'timestamp_ntz'
           ELSE 'string'
       END AS data_type,
       counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM clean_transactions)
UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
