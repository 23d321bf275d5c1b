WITH flat AS (
    SELECT
        id AS user_id, snapshot_date, lower(trim(email, ' ')) AS email, username,
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(name.firstname, ' '), ' ')],
            ' ') AS first_name,
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(name.lastname, ' '), ' ')],
            ' ') AS last_name,
        phone,
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(address.city, ' '), ' ')],
            ' ') AS city,
        trim(address.street, ' ') AS street, address.number AS street_number, trim(address.zipcode, ' ') AS zipcode,
        try_cast(regexp_extract(address.geolocation.lat, '^[-+0-9.eE ]+$') AS DOUBLE) AS latitude,
        try_cast(regexp_extract(address.geolocation.long, '^[-+0-9.eE ]+$') AS DOUBLE) AS longitude,
        ingestion_ts
    FROM users_raw
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY ingestion_ts DESC, record_no DESC) = 1
)
SELECT
    *,
    concat_ws(' ', first_name, last_name) AS full_name,
    regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS email_is_valid,
    CASE
        WHEN zipcode[1] BETWEEN '0' AND '2' THEN 'East'
        WHEN zipcode[1] BETWEEN '3' AND '5' THEN 'South/Central'
        WHEN zipcode[1] BETWEEN '6' AND '7' THEN 'Central'
        WHEN zipcode[1] BETWEEN '8' AND '9' THEN 'West'
        ELSE 'Unknown'
    END AS us_region
FROM flat
