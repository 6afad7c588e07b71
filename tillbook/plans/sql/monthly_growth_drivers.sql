-- with: fact
WITH months AS (
    SELECT year, month, row_number() OVER (ORDER BY year, month) AS place,
           (sum(added_cents) - lag(sum(added_cents)) OVER (ORDER BY year, month)) / 100 AS change,
           sum(if(product_id IS NULL, added_cents, 0)) AS unidentified,
           (unidentified - lag(unidentified) OVER (ORDER BY year, month)) / 100 AS unidentified_effect
    FROM fact
    WHERE year IS NOT NULL
    GROUP BY year, month
), sold AS (
    SELECT place, product_id, sum(quantity) AS q, sum(price * quantity) AS g, sum(cents) / 100 AS r
    FROM fact JOIN months USING (year, month)
    WHERE cents IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
), effects AS (
    SELECT coalesce(n.place, o.place + 1) AS place,
           sum((n.q - o.q) * o.g / o.q) AS volume_effect, sum(n.g - n.q * o.g / o.q) AS price_effect,
           sum((o.g - o.r) - (n.g - n.r)) AS discount_effect,
           sum(n.r) FILTER (o.q IS NULL) AS entry_effect, -sum(o.r) FILTER (n.q IS NULL) AS exit_effect
    FROM sold n FULL JOIN sold o ON n.product_id = o.product_id AND n.place = o.place + 1
    GROUP BY ALL
)
SELECT year, month, change, coalesce(COLUMNS('^(volume|price|discount|entry|exit)_effect'), 0), unidentified_effect
FROM months LEFT JOIN effects USING (place)
WHERE place > 1
