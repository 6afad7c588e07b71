-- with: fact
SELECT lpad(bin(15 - grouping(period, category, city, purchase_location)), 4, '0') AS grain,
       period, category, city, purchase_location,
       coalesce(sum(cents), 0) / 100 AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       count(*) AS row_count, count(DISTINCT customer_id) AS customers
FROM fact
GROUP BY CUBE (period, category, city, purchase_location)
HAVING list_count([period, category, city, purchase_location]) = length(replace(grain, '0', ''))
