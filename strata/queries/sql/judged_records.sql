SELECT DISTINCT
    source_domain, record_no, id, snapshot_date, ingestion_ts, batch_id, products,
    CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN source_domain = 'products' AND price IS NULL THEN 'null_price'
        WHEN price < 0 OR NOT isfinite(price) THEN 'bad_price'
        WHEN source_domain = 'carts' AND userid IS NULL THEN 'null_user'
    END AS reason
FROM raw_records
