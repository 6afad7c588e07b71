-- with: history_metrics
WITH ranked AS (
    SELECT *, count(*) OVER everyone AS n,
           quantile_cont(recency, [0.25, 0.5, 0.75]) OVER everyone AS quartiles,
           row_number() OVER (PARTITION BY cutoff ORDER BY frequency, customer_id) AS frequency_rank,
           row_number() OVER (PARTITION BY cutoff ORDER BY spent_cents, customer_id) AS spend_rank
    FROM history_metrics
    WINDOW everyone AS (PARTITION BY cutoff)
)
SELECT *,
       4 - (quartiles[1] < recency)::INT - (quartiles[2] < recency)::INT - (quartiles[3] < recency)::INT AS r_score,
       1 + len([j FOR j IN [1, 2, 3] IF 4 * (frequency_rank - 1) > j * (n - 1)])::INT AS f_score,
       1 + len([j FOR j IN [1, 2, 3] IF 4 * (spend_rank - 1) > j * (n - 1)])::INT AS m_score,
       r_score + f_score + m_score AS rfm_score,
       CASE
           WHEN rfm_score >= 10 THEN 'Champions'
           WHEN rfm_score >= 7 THEN 'Loyal Customers'
           WHEN rfm_score >= 5 THEN 'Potential Loyalists'
           WHEN rfm_score < 5 THEN 'At Risk'
       END AS segment
FROM ranked
