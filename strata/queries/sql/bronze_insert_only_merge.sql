SELECT
    source_domain, record_no, id, snapshot_date, ingestion_ts, batch_id,
    if(loaded_at < TIMESTAMPTZ '2026-02-01 00:00:00+00', 1, 2) AS load_step
FROM raw_records
QUALIFY row_number() OVER (
    PARTITION BY
        source_domain, snapshot_date, id,
        title, price, category, description, image, rating,
        email, username, phone, name, address,
        userid, date, products
    ORDER BY loaded_at, record_no
) = 1
