-- with: fact
SELECT year, month, month_name, sum(added_cents) / 100 AS revenue FROM fact WHERE year IS NOT NULL GROUP BY ALL
