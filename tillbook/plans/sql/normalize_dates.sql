-- with: union_feeds
SELECT date_num, date_text, date_ts,
       CASE
           WHEN trunc(date_num) BETWEEN -81182 AND 106751 THEN TIMESTAMP '1899-12-30' + to_days(trunc(date_num)::INT)
           WHEN date_num IS NOT NULL THEN NULL
           WHEN regexp_full_match(date_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                AND try_strptime(date_text, '%m-%d-%Y') BETWEEN '1677-09-22' AND '2262-04-11'
               THEN try_strptime(date_text, '%m-%d-%Y')
           WHEN date_text IS NULL THEN date_ts
       END AS transaction_date,
       count(*) AS row_count
FROM union_feeds
GROUP BY date_num, date_text, date_ts
