-- with: raw_texts = feed_and_catalog_texts, clean_transactions
-- DuckDB measures edit distance in bytes, so each pair of names is first recoded to one byte per character.
WITH listed AS (
    SELECT DISTINCT clean_value AS catalog_name
    FROM clean_text_fields
    WHERE column_name = 'product_name' AND raw_value IN (SELECT product_name FROM product_details)
), unlisted AS (
    SELECT product_name, count(*) AS row_count
    FROM clean_transactions
    WHERE product_name IS NOT NULL AND product_name NOT IN (SELECT catalog_name FROM listed)
    GROUP BY product_name
), compared AS (
    SELECT product_name, catalog_name,
           CASE WHEN strlen(product_name || catalog_name) > length(product_name || catalog_name)
                THEN array_to_string(list_distinct(string_split(product_name || catalog_name, '')), '') END AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS one_byte,
           CASE WHEN alphabet IS NULL THEN levenshtein(product_name, catalog_name)
                ELSE levenshtein(translate(product_name, alphabet, one_byte),
                                 translate(catalog_name, alphabet, one_byte))
           END AS distance
    FROM unlisted
    JOIN listed ON length(catalog_name) BETWEEN length(product_name) - 2 AND length(product_name) + 2
)
SELECT product_name, row_count, catalog_name, distance::INT AS distance
FROM unlisted
LEFT JOIN (SELECT * FROM compared WHERE distance <= 2) USING (product_name)
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY distance, catalog_name) = 1
