-- with: build_sales_fact
SELECT * REPLACE (
    nullif(customer_name, '') AS customer_name,
    nullif(product_name, '') AS product_name,
    nullif(category, '') AS category,
    nullif(payment_method, '') AS payment_method,
    nullif(purchase_location, '') AS purchase_location,
    nullif(city, '') AS city
)
FROM build_sales_fact
