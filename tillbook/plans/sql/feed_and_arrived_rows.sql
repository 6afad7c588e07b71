-- with: first_load = feed_rows, arrived_rows
SELECT * FROM first_load
UNION ALL BY NAME
SELECT * FROM arrived_rows
