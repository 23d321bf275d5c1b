SELECT
    cart_id, line.product_id, line.snapshot_date, line.user_id, quantity,
    product.snapshot_date AS price_date, price AS unit_price, customer.snapshot_date AS user_date, us_region,
    round(quantity * price::DECIMAL(18, 6), 2)::DOUBLE AS line_revenue
FROM silver_cart_items AS line
ASOF LEFT JOIN silver_products AS product
    ON line.product_id = product.product_id AND line.snapshot_date >= product.snapshot_date
ASOF LEFT JOIN silver_users AS customer
    ON line.user_id = customer.user_id AND line.snapshot_date >= customer.snapshot_date
