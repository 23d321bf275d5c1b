WITH typed AS (
    SELECT
        try_cast((record -> 'id')::VARCHAR AS BIGINT) AS id,
        try_cast((record -> 'userId')::VARCHAR AS BIGINT) AS userid,
        record ->> 'date' AS date,
        [
            if(entry IS NULL, NULL, struct_pack(productid := entry.productId, quantity := entry.quantity))
            FOR entry IN from_json(record -> 'products', '[{"productId": "BIGINT", "quantity": "BIGINT"}]')
        ] AS products,
        snapshot_date, ingestion_ts, source_file
    FROM landed_records
    WHERE source_domain = 'carts'
)
SELECT
    *,
    'manual' AS batch_id,
    sha256(json_strip_nulls(to_json(struct_pack(id, userid, date, products)))::VARCHAR) AS record_hash
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, id, userid, date, products ORDER BY ingestion_ts, source_file
) = 1
