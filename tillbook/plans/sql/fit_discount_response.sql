-- with: fact
WITH points AS (
    SELECT category, discount, unnest(['quantity', 'revenue']) AS target, unnest([quantity, cents / 100]) AS y
    FROM fact
    WHERE category IS NOT NULL
), fits AS (
    SELECT category, target, count(y) AS row_count,
           count(DISTINCT discount) FILTER (y IS NOT NULL) > 1 AS has_line, count(DISTINCT y) > 1 AS varies,
           regr_intercept(y, discount) AS intercept, regr_slope(y, discount) AS slope, corr(y, discount) AS correlation
    FROM points
    GROUP BY ALL
)
SELECT category, target, row_count, if(has_line, intercept, NULL) AS intercept, if(has_line, slope, NULL) AS slope,
       if(has_line AND varies, correlation, NULL) AS correlation
FROM fits
