SELECT 'retail_data1' AS source, * FROM retail_data1
UNION ALL BY NAME
SELECT 'retail_data2' AS source, * FROM retail_data2
