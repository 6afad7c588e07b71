-- with: fact
SELECT panel, key1, key2, 'revenue' AS metric, sum(added_cents) / 100 AS value
FROM (
    SELECT unnest(['city', 'channel', 'payment', 'city_channel', 'city_payment']) AS panel,
           unnest([city, purchase_location, payment_method, city, city]) AS key1,
           unnest(['', '', '', purchase_location, payment_method]) AS key2,
           added_cents
    FROM fact
)
WHERE key1 IS NOT NULL AND key2 IS NOT NULL
GROUP BY panel, key1, key2
