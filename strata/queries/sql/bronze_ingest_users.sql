WITH typed AS (
    SELECT
        try_cast((record -> 'id')::VARCHAR AS BIGINT) AS id,
        record ->> 'email' AS email,
        record ->> 'username' AS username,
        record ->> 'phone' AS phone,
        from_json(record -> 'name', '{"firstname": "VARCHAR", "lastname": "VARCHAR"}') AS name,
        from_json(record -> 'address', '{
            "city": "VARCHAR", "street": "VARCHAR", "number": "BIGINT", "zipcode": "VARCHAR",
            "geolocation": {"lat": "VARCHAR", "long": "VARCHAR"}
        }') AS address,
        snapshot_date, ingestion_ts, source_file
    FROM landed_records
    WHERE source_domain = 'users'
)
SELECT
    *,
    'manual' AS batch_id,
    sha256(json_strip_nulls(to_json(struct_pack(id, email, username, phone, name, address)))::VARCHAR) AS record_hash
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, id, email, username, phone, name, address ORDER BY ingestion_ts, source_file
) = 1
