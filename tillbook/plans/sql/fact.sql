-- with: clean_transactions
SELECT *,
       CASE WHEN abs(price * quantity * (1 - discount) * 100) < 1e18
            THEN round_even(price * quantity * (1 - discount) * 100, 0)::BIGINT END AS cents,
       year(transaction_date)::INT AS year,
       month(transaction_date)::INT AS month,
       strftime(transaction_date, '%b') AS month_name,
       quarter(transaction_date)::INT AS quarter,
       dayname(transaction_date) AS day_of_week,
       coalesce(isodow(transaction_date) > 5, false) AS is_weekend,
       strftime(transaction_date, '%Y-%m') AS period,
       coalesce(cents, 0) AS added_cents
FROM clean_transactions
