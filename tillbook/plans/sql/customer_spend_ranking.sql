-- with: history_segments
SELECT customer_id, monetary, spend_rank, frequency_rank,
       sum(spent_cents) OVER (ORDER BY spend_rank DESC) / 100 / nullif(sum(spent_cents) OVER () / 100, 0) AS top_share
FROM history_segments
