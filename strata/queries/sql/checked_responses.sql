SELECT DISTINCT
    *,
    sha256(body) AS payload_sha256,
    CASE
        WHEN status_code BETWEEN 500 AND 599 THEN 'retry'
        WHEN status_code IS NULL OR status_code <> 200 THEN 'failed'
        WHEN content_type IS NULL
            OR lower(trim(split_part(content_type, ';', 1), ' ')) <> 'application/json' THEN 'not_json'
        WHEN body IS NULL OR strlen(body) <= 2 THEN 'empty'
    END AS refusal
FROM api_responses
