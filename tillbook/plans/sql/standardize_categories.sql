-- with: union_feeds, category_spellings
SELECT source, r.category AS raw_category, coalesce(standard, r.category) AS category,
       standard IS NOT NULL AS is_mapped, count(*) AS row_count
FROM union_feeds r
LEFT JOIN category_spellings ON spelling = r.category
GROUP BY ALL
