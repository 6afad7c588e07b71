"""Models trained on sales data with Spark: clustering, classification, forecasting and recommendations."""
