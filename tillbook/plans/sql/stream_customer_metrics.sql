-- with: feed_rows = feed_and_arrived_rows, rfm_metrics
SELECT customer_id, last_purchase, frequency, monetary FROM rfm_metrics
