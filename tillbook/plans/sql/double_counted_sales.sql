-- with: fact
WITH sales AS (
    SELECT *, CASE WHEN transaction_id IS NULL THEN 0 ELSE copies - 1 END AS surplus
    FROM (SELECT * EXCLUDE (source), count(*) AS copies FROM fact GROUP BY ALL)
)
SELECT coalesce(period, 'undated') AS period,
       sum(copies)::BIGINT AS row_count, sum(copies * added_cents) / 100 AS revenue,
       sum(surplus)::BIGINT AS surplus_rows, sum(surplus * added_cents) / 100 AS surplus_revenue
FROM sales
GROUP BY ALL
