SELECT
    'raw' AS stage,
    (SELECT count(*) FROM products_raw WHERE id IS NULL OR price < 0) AS bad_products,
    (SELECT count(*) FROM (SELECT unnest(products) AS entry FROM carts_raw)
        WHERE entry.productid IS NULL OR entry.quantity <= 0) AS bad_items,
    (SELECT count(*) FROM users_raw WHERE id IS NULL) AS bad_users
UNION ALL
SELECT
    'silver',
    (SELECT count(*) FROM silver_products WHERE product_id IS NULL OR price < 0),
    (SELECT count(*) FROM silver_cart_items WHERE product_id IS NULL OR quantity <= 0),
    (SELECT count(*) FROM silver_users WHERE user_id IS NULL)
