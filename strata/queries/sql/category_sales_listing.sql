SELECT snapshot_month, category, n_carts, units_sold, revenue, revenue_per_cart
FROM gold_sales_by_category_month
ORDER BY snapshot_month, category NULLS LAST
