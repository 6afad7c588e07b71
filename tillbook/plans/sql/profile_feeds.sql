-- with: deduplicate_feeds
WITH cells AS (
    SELECT source, column_name, is_missing, copies
    FROM (
        SELECT source, copies, COLUMNS(* EXCLUDE (source, copies, date_num, date_text, date_ts)) IS NULL,
               date_num IS NULL AND date_text IS NULL AND date_ts IS NULL AS transaction_date
        FROM (
            SELECT * FROM deduplicate_feeds
            UNION ALL BY NAME
            SELECT unnest(['retail_data1', 'retail_data2']) AS source, 0 AS copies
        )
    )
    UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (source, copies))))
)
SELECT source, column_name,
       CASE
           WHEN column_name IN ('transaction_id', 'customer_id', 'product_id', 'quantity') THEN 'bigint'
           WHEN column_name IN ('price', 'discount') THEN 'double'
           WHEN column_name = 'transaction_date' THEN 'struct<num:double,text:string,ts:timestamp_ntz>'
           ELSE 'string'
       END AS data_type,
       sum(copies * is_missing::INT)::BIGINT AS null_count,
       sum(copies)::BIGINT AS row_count,
       16 AS column_count,
       sum(greatest(copies - 1, 0))::BIGINT AS duplicate_rows
FROM cells
GROUP BY source, column_name
