-- with: fact
WITH agreed AS (
    SELECT * EXCLUDE (source) FROM fact WHERE source = 'retail_data1'
    INTERSECT
    SELECT * EXCLUDE (source) FROM fact WHERE source = 'retail_data2'
)
SELECT transaction_id,
       count(*) FILTER (source = 'retail_data1') AS rows_1,
       count(*) FILTER (source = 'retail_data2') AS rows_2,
       sum(added_cents) FILTER (source = 'retail_data1') / 100 AS revenue_1,
       sum(added_cents) FILTER (source = 'retail_data2') / 100 AS revenue_2,
       CASE WHEN transaction_id IN (SELECT transaction_id FROM agreed) THEN 'copy' ELSE 'conflict' END AS verdict
FROM fact
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING rows_1 > 0 AND rows_2 > 0
