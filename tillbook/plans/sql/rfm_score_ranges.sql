-- with: rfm_segments
SELECT measure, score, count(*) AS customers, min(amount) AS min_value, max(amount) AS max_value
FROM (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS measure, unnest([r_score, f_score, m_score]) AS score,
           unnest([recency, frequency, monetary]) AS amount
    FROM rfm_segments
)
WHERE score IS NOT NULL
GROUP BY ALL
