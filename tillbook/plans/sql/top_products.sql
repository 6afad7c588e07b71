-- with: product_performance
SELECT position, * EXCLUDE (position) FROM product_performance WHERE position <= 10
