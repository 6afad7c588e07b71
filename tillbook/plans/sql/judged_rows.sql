-- with: deduplicate_feeds
SELECT *,
       CASE
           WHEN payment_status IS DISTINCT FROM 'successful' THEN 1
           WHEN copy_no > 1 THEN 2
           WHEN coalesce(quantity, 0) <= 0 THEN 3
           WHEN coalesce(discount, -1) NOT BETWEEN 0 AND 1 THEN 4
       END AS dropped_in,
       ['payment_status', 'duplicate', 'quantity', 'discount'][dropped_in] AS reason
FROM (SELECT *, unnest(generate_series(1, copies)) AS copy_no FROM deduplicate_feeds)
