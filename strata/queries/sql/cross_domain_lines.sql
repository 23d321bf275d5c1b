WITH lines AS (
    SELECT
        snapshot_date, cart_id, product_id, full_name, us_region, title, category, quantity, price,
        round(quantity * price::DECIMAL(18, 6), 2)::DOUBLE AS line_amount
    FROM silver_cart_items
    JOIN silver_products USING (product_id, snapshot_date)
    JOIN silver_users USING (user_id, snapshot_date)
)
SELECT row_number() OVER (ORDER BY snapshot_date DESC, line_amount DESC, cart_id, product_id)::INT AS row_rank, *
FROM lines
QUALIFY row_rank <= 40
