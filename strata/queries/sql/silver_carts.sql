SELECT
    cart_id, snapshot_date, user_id, cart_date,
    count(DISTINCT product_id) AS n_distinct_products,
    sum(quantity)::BIGINT AS total_quantity,
    strftime(cart_date, '%Y-%m') AS cart_month
FROM silver_cart_items
GROUP BY ALL
