-- with: raw_texts = feed_texts
SELECT column_name, raw_value,
       CASE
           WHEN column_name = 'purchase_location' THEN lower(stripped)
           WHEN column_name = 'product_name' AND stripped <> '' THEN array_to_string(
               [upper(run[1]) || lower(run[2:])
                FOR run IN regexp_extract_all(stripped, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')], '')
           ELSE stripped
       END AS clean_value,
       row_count
FROM (
    SELECT column_name, raw_value, count(*) AS row_count,
           regexp_replace(raw_value, '^[\p{Z}\x09-\x0d\x1c-\x1f\x85]+|[\p{Z}\x09-\x0d\x1c-\x1f\x85]+$', '', 'g')
               AS stripped
    FROM raw_texts
    GROUP BY column_name, raw_value
)
