-- with: rfm_segments
SELECT segment, count(*) AS customers, row_number() OVER (ORDER BY count(*) DESC, segment) AS position
FROM rfm_segments
WHERE segment IS NOT NULL
GROUP BY segment
