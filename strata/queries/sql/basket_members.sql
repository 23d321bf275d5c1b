SELECT cart_id, product_id FROM silver_cart_items QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY cart_id)
