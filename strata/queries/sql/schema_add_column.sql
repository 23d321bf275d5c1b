SELECT
    source_file, snapshot_date,
    try_cast((record -> 'id')::VARCHAR AS BIGINT) AS id,
    try_cast((record -> 'price')::VARCHAR AS DOUBLE) AS price,
    if(is_early, NULL, try_cast((record -> 'margin')::VARCHAR AS DOUBLE)) AS margin,
    if(is_early, 1, 2) AS load_step
FROM (SELECT *, last_modified < TIMESTAMPTZ '2026-03-10 00:00:00+00' AS is_early FROM landed_records)
WHERE source_domain = 'products'
