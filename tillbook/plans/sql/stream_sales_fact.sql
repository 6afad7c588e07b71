-- with: feed_rows = arrived_rows, build_sales_fact
SELECT * FROM build_sales_fact
