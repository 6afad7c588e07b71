-- with: revenue_by_category, revenue_by_city, product_performance, rfm_segments, revenue_by_month
WITH lines(report, amount, place) AS (
    SELECT 'kpi_revenue_by_category', total_revenue, position FROM revenue_by_category
    UNION ALL SELECT 'kpi_revenue_by_city', total_revenue, position FROM revenue_by_city
    UNION ALL SELECT 'kpi_top_products', total_revenue, position FROM product_performance
    UNION ALL SELECT 'rfm_segments', monetary, customer_id FROM rfm_segments
    UNION ALL SELECT 'kpi_mom_growth', revenue, year * 12 + month FROM revenue_by_month
)
SELECT report, header, count(amount) AS row_count,
       coalesce(sum(amount::DECIMAL(28, 2)), 0)::DOUBLE AS revenue_sum, arg_min(amount, place) AS first_revenue
FROM (VALUES
    ('kpi_revenue_by_category', 'Category,Total Revenue'),
    ('kpi_revenue_by_city', 'City,Total Revenue'),
    ('kpi_top_products', 'product_name,Total_Revenue,Units_Sold,Transactions'),
    ('rfm_segments', 'customer_id,Recency,Frequency,Monetary,R_Score,F_Score,M_Score,RFM_Score,Segment'),
    ('kpi_mom_growth', 'year,month,month_name,revenue,prev_revenue,MoM_Growth_%')
) reports(report, header)
LEFT JOIN lines USING (report)
GROUP BY report, header
