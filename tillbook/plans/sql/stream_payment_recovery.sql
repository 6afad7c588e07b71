SELECT f.arrival_id, f.source, f.transaction_id, f.received_at AS failed_at, min(s.received_at) AS recovered_at
FROM feed_arrivals f
LEFT JOIN feed_arrivals s
  ON s.payment_status = 'successful' AND s.source = f.source AND s.transaction_id = f.transaction_id
 AND s.received_at BETWEEN f.received_at AND f.received_at + INTERVAL 24 HOURS
WHERE f.payment_status = 'failed'
GROUP BY ALL
