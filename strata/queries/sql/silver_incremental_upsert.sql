WITH valid AS (
    SELECT * FROM products_raw WHERE id IS NOT NULL AND isfinite(price) AND price >= 0
), first_step AS (
    SELECT id AS product_id, snapshot_date, record_no AS first_record, price AS previous_price FROM valid
    WHERE loaded_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY ingestion_ts DESC, record_no DESC) = 1
), second_step AS (
    SELECT id AS product_id, snapshot_date, record_no FROM valid
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY ingestion_ts DESC, record_no DESC) = 1
)
SELECT
    product_id, snapshot_date, title, category, price, ingestion_ts,
    CASE WHEN first_record IS NULL THEN 'inserted' WHEN first_record <> record_no THEN 'updated' ELSE 'kept' END
        AS action,
    previous_price
FROM silver_products
JOIN second_step USING (product_id, snapshot_date)
LEFT JOIN first_step USING (product_id, snapshot_date)
