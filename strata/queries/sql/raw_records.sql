SELECT 'products' AS source_domain, * FROM products_raw
UNION ALL BY NAME SELECT 'users' AS source_domain, * FROM users_raw
UNION ALL BY NAME SELECT 'carts' AS source_domain, * FROM carts_raw
