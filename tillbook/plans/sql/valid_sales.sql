-- with: deduplicate_feeds
SELECT * FROM deduplicate_feeds WHERE payment_status = 'successful' AND quantity > 0 AND discount BETWEEN 0 AND 1
