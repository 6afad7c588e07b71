-- with: feed_rows
SELECT source, transaction_id, customer_id, customer_name, product_id, product_name, category,
       if(isnan(price), NULL, price) AS price,
       quantity,
       if(isnan(discount), NULL, discount) AS discount,
       if(isnan(transaction_date.num), NULL, transaction_date.num) AS date_num,
       transaction_date.text AS date_text,
       transaction_date.ts AS date_ts,
       payment_status, payment_method, purchase_location, city, email, phone
FROM feed_rows
