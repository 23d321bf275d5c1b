SELECT * FROM silver_cart_items
