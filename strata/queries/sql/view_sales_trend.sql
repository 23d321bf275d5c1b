SELECT snapshot_month, category, revenue, units_sold, n_carts FROM gold_sales_by_category_month
