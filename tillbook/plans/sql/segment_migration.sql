-- with: histories = quarterly_histories, history_segments
SELECT later.cutoff, coalesce(earlier.segment, 'New') AS from_segment, later.segment AS to_segment,
       count(*) AS customers
FROM history_segments later
LEFT JOIN history_segments earlier
  ON earlier.customer_id = later.customer_id AND earlier.cutoff + INTERVAL 3 MONTHS = later.cutoff
WHERE later.cutoff > DATE '2024-01-01'
GROUP BY ALL
