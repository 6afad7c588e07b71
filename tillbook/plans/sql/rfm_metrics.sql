-- with: history_metrics
SELECT customer_id, snapshot, last_purchase, recency, frequency, monetary FROM history_metrics
