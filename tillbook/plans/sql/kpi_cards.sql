-- with: core_kpis
SELECT unnest(range(1, 7)) AS position,
       unnest([
           'Total Revenue', 'Total Transactions', 'Total Unique Customers',
           'Average Order Value', 'Average Discount', 'Total Units Sold'
       ]) AS label,
       unnest([
           '₹' || format('{:,.2f}', total_revenue),
           format('{:,}', total_transactions),
           format('{:,}', total_customers),
           '₹' || format('{:,.2f}', avg_order_value),
           format('{:.1f}%', avg_discount * 100),
           format('{:,}', units_sold)
       ]) AS display
FROM core_kpis
