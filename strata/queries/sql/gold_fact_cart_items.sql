SELECT
    cart_id, product_id, snapshot_date, strftime(snapshot_date, '%Y-%m') AS snapshot_month,
    cart_date, strftime(cart_date, '%Y-%m') AS cart_month_native, user_id, us_region, city,
    coalesce(dated.title, newest.title) AS product_title,
    coalesce(dated.category, newest.category) AS category,
    quantity,
    coalesce(dated.price, newest.price) AS unit_price,
    round(quantity * unit_price::DECIMAL(18, 6), 2)::DOUBLE AS line_revenue
FROM silver_cart_items
LEFT JOIN silver_products AS dated USING (product_id, snapshot_date)
LEFT JOIN gold_dim_products AS newest USING (product_id)
LEFT JOIN gold_dim_users USING (user_id)
