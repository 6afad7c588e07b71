-- with: feed_rows = feed_and_arrived_rows, build_sales_fact
SELECT * FROM build_sales_fact
