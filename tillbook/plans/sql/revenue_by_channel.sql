-- with: fact
SELECT purchase_location, sum(added_cents) / 100 AS revenue FROM fact WHERE purchase_location IS NOT NULL GROUP BY ALL
