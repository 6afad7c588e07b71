-- with: fact, sheet_products, category_spellings
SELECT f.category, listed.standard AS listed_category,
       count(DISTINCT product_id) AS products, count(*) AS row_count, sum(added_cents) / 100 AS revenue
FROM fact f
JOIN sheet_products p USING (product_id)
JOIN category_spellings listed ON listed.spelling = p.category
WHERE f.category <> listed.standard AND f.category IN (SELECT standard FROM category_spellings)
GROUP BY ALL
