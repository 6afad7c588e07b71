-- with: feed_and_arrived_rows
SELECT * REPLACE ('before ' || source AS source) FROM first_load
UNION ALL BY NAME
SELECT * REPLACE ('after ' || source AS source) FROM feed_and_arrived_rows
