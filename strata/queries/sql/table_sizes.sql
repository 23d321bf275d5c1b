SELECT 'bronze' AS layer, 'products_raw' AS table_name, count(*) AS n_rows, NULL::DOUBLE AS revenue FROM products_raw
UNION ALL SELECT 'bronze', 'users_raw', count(*), NULL FROM users_raw
UNION ALL SELECT 'bronze', 'carts_raw', count(*), NULL FROM carts_raw
UNION ALL SELECT 'silver', 'products', count(*), NULL FROM silver_products
UNION ALL SELECT 'silver', 'users', count(*), NULL FROM silver_users
UNION ALL SELECT 'silver', 'carts', count(*), NULL FROM silver_carts
UNION ALL SELECT 'silver', 'cart_items', count(*), NULL FROM silver_cart_items
UNION ALL SELECT 'gold', table_name, n_rows, if(table_name = 'fact_cart_items', revenue, NULL) FROM gold_build_all
