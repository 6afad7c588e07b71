-- with: union_feeds
SELECT *, count(*) AS copies FROM union_feeds GROUP BY ALL
