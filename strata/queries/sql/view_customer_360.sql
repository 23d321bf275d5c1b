SELECT user_id, full_name, users.us_region, count(DISTINCT cart_id) AS n_carts,
    sum(line_revenue::DECIMAL(18, 2))::DOUBLE AS revenue
FROM gold_fact_cart_items JOIN gold_dim_users AS users USING (user_id)
GROUP BY ALL
