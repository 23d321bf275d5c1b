SELECT
    listing, row_rank::INT AS row_rank, snapshot_date, cart_id, product_id, user_id, full_name, us_region, category,
    price, quantity, line_revenue
FROM (
    SELECT 'silver_products' AS listing, row_number() OVER (ORDER BY snapshot_date DESC, product_id) AS row_rank, *
    FROM silver_products QUALIFY row_rank <= 25
    UNION ALL BY NAME
    SELECT 'silver_users' AS listing, row_number() OVER (ORDER BY snapshot_date DESC, user_id) AS row_rank, *
    FROM silver_users QUALIFY row_rank <= 25
    UNION ALL BY NAME
    SELECT 'silver_cart_items' AS listing,
        row_number() OVER (ORDER BY snapshot_date DESC, cart_id, product_id) AS row_rank, *
    FROM silver_cart_items QUALIFY row_rank <= 30
    UNION ALL BY NAME
    SELECT 'gold_dim_products' AS listing, row_number() OVER (ORDER BY category NULLS LAST, product_id) AS row_rank, *
    FROM gold_dim_products QUALIFY row_rank <= 25
    UNION ALL BY NAME
    SELECT
        'gold_fact_cart_items' AS listing,
        row_number() OVER (ORDER BY snapshot_month DESC, cart_id, product_id, snapshot_date) AS row_rank,
        *
    FROM gold_fact_cart_items QUALIFY row_rank <= 30
)
