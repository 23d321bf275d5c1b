WITH early_objects AS (
    SELECT * FROM landing_objects WHERE last_modified < TIMESTAMPTZ '2026-03-10 00:00:00+00'
), products_raw AS (
    SELECT *, (source_file, record_hash) AS record_no
    FROM (
        (WITH landing_objects AS (SELECT * FROM early_objects) SELECT *, 1 AS load_no FROM {bronze_ingest_products})
        UNION ALL SELECT *, 2 FROM bronze_ingest_products
    )
    QUALIFY load_no = min(load_no) OVER (PARTITION BY snapshot_date, record_hash)
), users_raw AS (
    SELECT *, (source_file, record_hash) AS record_no
    FROM (
        (WITH landing_objects AS (SELECT * FROM early_objects) SELECT *, 1 AS load_no FROM {bronze_ingest_users})
        UNION ALL SELECT *, 2 FROM bronze_ingest_users
    )
    QUALIFY load_no = min(load_no) OVER (PARTITION BY snapshot_date, record_hash)
), carts_raw AS (
    SELECT *, (source_file, record_hash) AS record_no
    FROM (
        (WITH landing_objects AS (SELECT * FROM early_objects) SELECT *, 1 AS load_no FROM {bronze_ingest_carts})
        UNION ALL SELECT *, 2 FROM bronze_ingest_carts
    )
    QUALIFY load_no = min(load_no) OVER (PARTITION BY snapshot_date, record_hash)
)
SELECT
    layer, table_name, n_rows,
    CASE table_name
        WHEN 'products_raw' THEN (SELECT count(*) FROM products_raw WHERE load_no = 1)
        WHEN 'users_raw' THEN (SELECT count(*) FROM users_raw WHERE load_no = 1)
        WHEN 'carts_raw' THEN (SELECT count(*) FROM carts_raw WHERE load_no = 1)
    END AS n_first_batch,
    revenue
FROM {table_sizes}
