SELECT product_id, snapshot_date, title, category, price, price_band, rating_rate,
    (DATE '2026-01-15' - snapshot_date)::INT AS age_days
FROM silver_products
WHERE snapshot_date <= DATE '2026-01-15'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY product_id)
