-- with: clean_transactions
WITH items AS (
    SELECT DISTINCT customer_id, transaction_date::DATE AS sale_date, product_id
    FROM clean_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding,
           (SELECT count(DISTINCT (customer_id, sale_date)) FROM items) AS all_baskets
    FROM items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       baskets / a.holding AS confidence, confidence * a.all_baskets / b.holding AS lift
FROM counted a
JOIN counted b ON a.customer_id = b.customer_id AND a.sale_date = b.sale_date AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding, a.all_baskets
HAVING baskets >= 2 AND baskets * 10000 >= a.all_baskets
