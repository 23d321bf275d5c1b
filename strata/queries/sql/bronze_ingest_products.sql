WITH typed AS (
    SELECT
        try_cast((record -> 'id')::VARCHAR AS BIGINT) AS id,
        record ->> 'title' AS title,
        try_cast((record -> 'price')::VARCHAR AS DOUBLE) AS price,
        record ->> 'category' AS category,
        record ->> 'description' AS description,
        record ->> 'image' AS image,
        from_json(record -> 'rating', '{"rate": "DOUBLE", "count": "BIGINT"}') AS rating,
        snapshot_date, ingestion_ts, source_file
    FROM landed_records
    WHERE source_domain = 'products'
)
SELECT
    *,
    'manual' AS batch_id,
    sha256(json_strip_nulls(to_json(struct_pack(id, title, price, category, description, image, rating)))::VARCHAR)
        AS record_hash
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, id, title, price, category, description, image, rating
    ORDER BY ingestion_ts, source_file
) = 1
