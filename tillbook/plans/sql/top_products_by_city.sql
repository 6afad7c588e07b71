-- with: fact
WITH totals AS (
    SELECT city, product_name, sum(added_cents) AS cents, sum(quantity)::BIGINT AS units_sold,
           sum(sum(added_cents)) OVER (PARTITION BY city) AS city_cents
    FROM fact
    WHERE city IS NOT NULL
    GROUP BY city, product_name
)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY cents DESC, product_name) AS position,
       product_name, cents / 100 AS revenue, units_sold, (cents / 100) / nullif(city_cents / 100, 0) AS city_share
FROM totals
WHERE product_name IS NOT NULL
QUALIFY position <= 10
