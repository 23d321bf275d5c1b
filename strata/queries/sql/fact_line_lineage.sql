WITH carts AS (
    SELECT DISTINCT ON (id, snapshot_date) id AS cart_id, snapshot_date, record_no, batch_id
    FROM carts_raw
    WHERE userid IS NOT NULL
    ORDER BY ingestion_ts DESC, record_no DESC
), dated AS (
    SELECT DISTINCT ON (id, snapshot_date) id AS product_id, snapshot_date, record_no, batch_id
    FROM products_raw
    WHERE isfinite(price) AND price >= 0
    ORDER BY ingestion_ts DESC, record_no DESC
), newest AS (
    SELECT DISTINCT ON (product_id) product_id, record_no, batch_id FROM dated ORDER BY snapshot_date DESC
), users AS (
    SELECT DISTINCT ON (id) id AS user_id, record_no, batch_id
    FROM users_raw
    ORDER BY snapshot_date DESC, ingestion_ts DESC, record_no DESC
)
SELECT
    cart_id, product_id, snapshot_date, line_revenue,
    carts.record_no AS cart_record_no,
    carts.batch_id AS cart_batch_id,
    CASE WHEN dated.record_no IS NOT NULL THEN 'snapshot' WHEN unit_price IS NOT NULL THEN 'current' ELSE 'none' END
        AS price_source,
    coalesce(dated.record_no, newest.record_no) AS price_record_no,
    coalesce(dated.batch_id, newest.batch_id) AS price_batch_id,
    users.record_no AS user_record_no,
    users.batch_id AS user_batch_id
FROM gold_fact_cart_items
JOIN carts USING (cart_id, snapshot_date)
LEFT JOIN dated USING (product_id, snapshot_date)
LEFT JOIN newest USING (product_id)
LEFT JOIN users USING (user_id)
