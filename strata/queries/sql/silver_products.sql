SELECT
    id AS product_id, snapshot_date, trim(title, ' ') AS title, price, lower(trim(category, ' ')) AS category,
    trim(description, ' ') AS description, image AS image_url, rating.rate AS rating_rate, rating.count AS rating_count,
    ingestion_ts,
    CASE WHEN price < 20 THEN '0-20' WHEN price < 50 THEN '20-50' WHEN price < 100 THEN '50-100' ELSE '100+' END
        AS price_band
FROM products_raw
WHERE id IS NOT NULL AND isfinite(price) AND price >= 0
QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY ingestion_ts DESC, record_no DESC) = 1
