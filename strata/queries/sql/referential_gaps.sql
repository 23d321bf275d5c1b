SELECT
    'product' AS entity, product_id AS entity_id,
    product_id NOT IN (SELECT product_id FROM silver_products) AS is_unknown,
    count(*) AS n_lines, count(DISTINCT cart_id) AS n_carts, min(snapshot_date) AS first_gap,
    max(snapshot_date) AS last_gap
FROM silver_cart_items ANTI JOIN silver_products USING (product_id, snapshot_date)
GROUP BY product_id
UNION ALL
SELECT
    'user' AS entity, user_id AS entity_id, user_id NOT IN (SELECT user_id FROM silver_users) AS is_unknown,
    count(*) AS n_lines, count(DISTINCT cart_id) AS n_carts, min(snapshot_date) AS first_gap,
    max(snapshot_date) AS last_gap
FROM silver_cart_items ANTI JOIN silver_users USING (user_id, snapshot_date)
GROUP BY user_id
