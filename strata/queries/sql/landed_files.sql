WITH parsed AS (
    SELECT
        *,
        CASE WHEN json_valid(body) THEN
            if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), [json(body)])
        END AS elements
    FROM landing_objects
    WHERE regexp_full_match(object_key, '(?s)shop/.*\.json')
)
SELECT
    * EXCLUDE elements,
    split_part(object_key, '/', 2) AS source_domain,
    try_cast(regexp_extract(object_key, 'snapshot_date=(\d{4}-\d\d-\d\d)', 1) AS DATE) AS snapshot_date,
    make_timestamptz(try_cast(regexp_extract(object_key, 'ingestion_ts=(\d+)', 1) AS BIGINT) * 1000) AS ingestion_ts,
    if(len([element FOR element IN elements IF json_type(element) != 'OBJECT']) = 0, elements, NULL) AS records
FROM parsed
