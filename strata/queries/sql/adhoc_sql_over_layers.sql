SELECT
    category,
    count(entry_no) AS n_entries_delivered,
    nullif(count(cart_id), 0) AS n_lines_kept,
    sum(units_sold)::BIGINT AS units_sold,
    max(revenue) AS best_month_revenue
FROM (
    SELECT category, entry_no
    FROM (SELECT unnest(products).productid AS product_id, generate_subscripts(products, 1) AS entry_no FROM carts_raw)
    LEFT JOIN gold_dim_products USING (product_id)
    UNION ALL BY NAME SELECT category, cart_id FROM silver_cart_items LEFT JOIN gold_dim_products USING (product_id)
    UNION ALL BY NAME SELECT category, units_sold, revenue FROM gold_sales_by_category_month
)
GROUP BY category
HAVING n_entries_delivered > 0
