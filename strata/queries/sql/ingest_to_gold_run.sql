WITH landing_objects AS (
    SELECT DISTINCT ON (object_key) object_key, received_at AS last_modified, body
    FROM ingest_land_responses JOIN api_responses USING (response_id)
    WHERE outcome = 'landed'
    ORDER BY received_at DESC, response_id DESC
), products_raw AS (SELECT *, (source_file, record_hash) AS record_no FROM {bronze_ingest_products}),
    users_raw AS (SELECT *, (source_file, record_hash) AS record_no FROM {bronze_ingest_users}),
    carts_raw AS (SELECT *, (source_file, record_hash) AS record_no FROM {bronze_ingest_carts}),
counted AS (
    SELECT coalesce(snapshot_date, DATE '2026-05-01') AS snapshot_date, 'file' AS kind
    FROM {landed_files}
    WHERE source_domain IN ('products', 'users', 'carts')
    UNION ALL SELECT snapshot_date, 'record' FROM products_raw
    UNION ALL SELECT snapshot_date, 'record' FROM users_raw
    UNION ALL SELECT snapshot_date, 'record' FROM carts_raw
    UNION ALL SELECT snapshot_date, 'product' FROM {silver_products}
    UNION ALL SELECT snapshot_date, 'user' FROM {silver_users}
    UNION ALL SELECT snapshot_date, 'cart' FROM {silver_carts}
    UNION ALL BY NAME SELECT snapshot_date, quantity, line_revenue FROM {gold_fact_cart_items}
)
SELECT
    snapshot_date,
    count(*) FILTER (kind = 'file') AS n_files,
    count(*) FILTER (kind = 'record') AS n_records,
    count(*) FILTER (kind = 'product') AS n_products,
    count(*) FILTER (kind = 'user') AS n_users,
    count(*) FILTER (kind = 'cart') AS n_carts,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(line_revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
FROM counted
GROUP BY snapshot_date
