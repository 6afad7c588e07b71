-- with: fact, sheet_products
WITH entries AS (
    SELECT product_id, count(*) AS entry_rows, count(DISTINCT if(isnan(price), NULL, price)) AS prices
    FROM product_details
    GROUP BY product_id
)
SELECT product_id, coalesce(entry_rows, 0) AS catalog_rows, coalesce(prices, 0) AS catalog_prices,
       p.price AS list_price,
       count(f.source) AS sale_rows,
       count(DISTINCT f.product_name) AS sale_names,
       count(f.source) FILTER (f.price IS NULL) AS unpriced_rows,
       count(*) FILTER (f.price <> p.price) AS off_list_rows
FROM entries
JOIN sheet_products p USING (product_id)
FULL JOIN fact f USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
