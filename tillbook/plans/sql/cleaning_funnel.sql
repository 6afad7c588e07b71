-- with: judged_rows
SELECT step_no, step,
       (SELECT count(*) FROM judged_rows WHERE coalesce(dropped_in, 5) >= step_no) AS rows_in,
       (SELECT count(*) FROM judged_rows WHERE dropped_in = step_no) AS rows_dropped,
       (SELECT count(*) FROM judged_rows WHERE coalesce(dropped_in, 5) > step_no) AS rows_left,
       CASE WHEN step_no = 4 THEN (SELECT count(discount) FROM judged_rows WHERE dropped_in = 4) END AS out_of_range
FROM (VALUES (1, 'payment_status'), (2, 'duplicate'), (3, 'quantity'), (4, 'discount')) steps(step_no, step)
