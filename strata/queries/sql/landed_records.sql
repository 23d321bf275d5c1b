SELECT
    object_key AS source_file,
    last_modified,
    source_domain,
    coalesce(snapshot_date, DATE '2026-05-01') AS snapshot_date,
    coalesce(ingestion_ts, TIMESTAMPTZ '2026-05-01 00:00:00+00') AS ingestion_ts,
    unnest(records) AS record
FROM landed_files
WHERE source_domain IN ('products', 'users', 'carts')
