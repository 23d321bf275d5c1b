SELECT DISTINCT id AS cart_id, snapshot_date FROM carts_raw WHERE id IS NOT NULL AND userid IS NOT NULL
