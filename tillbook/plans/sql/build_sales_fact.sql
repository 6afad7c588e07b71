-- with: fact
SELECT * RENAME (cents AS revenue)
FROM (SELECT * EXCLUDE (period, added_cents) REPLACE (cents / 100 AS cents) FROM fact)
