WITH customers AS (
    SELECT
        full_name, us_region, count(DISTINCT cart_id) AS n_carts, sum(quantity)::BIGINT AS units_bought,
        round(sum(quantity * price::DECIMAL(18, 6)), 2)::DOUBLE AS revenue
    FROM silver_cart_items
    JOIN silver_products USING (product_id, snapshot_date)
    JOIN silver_users USING (user_id, snapshot_date)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY revenue DESC, full_name, us_region)::INT AS row_rank, *
FROM customers
QUALIFY row_rank <= 10
