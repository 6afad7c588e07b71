SELECT * EXCLUDE (arrival_id, received_at) FROM feed_arrivals
