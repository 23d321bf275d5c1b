SELECT * EXCLUDE (avg_line_revenue, revenue_per_cart) FROM gold_sales_by_category_month
