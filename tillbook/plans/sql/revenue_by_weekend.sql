-- with: fact
SELECT if(is_weekend, 'Weekend', 'Weekday') AS day_type, sum(added_cents) / 100 AS revenue FROM fact GROUP BY ALL
