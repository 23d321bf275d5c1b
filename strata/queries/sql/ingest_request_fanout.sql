WITH defaulted AS (
    SELECT
        request_id,
        epoch_us(requested_at) // 1000 AS millis,
        coalesce(nullif(trim(snapshot_date, ' '), ''), strftime(make_timestamp(epoch_us(requested_at)), '%Y-%m-%d'))
            AS day,
        string_split(coalesce(nullif(trim(domains, ' '), ''), 'products,users,carts'), ',') AS pieces,
        if(regexp_full_match(trim(cart_limit, ' '), '[0-9]{1,18}'), try_cast(cart_limit AS BIGINT), 0) AS most
    FROM ingest_requests
), calls AS (
    SELECT *, generate_subscripts(pieces, 1) AS piece_no, regexp_extract(unnest(pieces), '[^ \t\n\v\f\r]+') AS word
    FROM defaulted
)
SELECT
    request_id, piece_no::INT AS piece_no, word AS source_domain, day AS snapshot_date, most AS cart_limit,
    CASE
        WHEN word IN ('products', 'users') THEN '/' || word
        WHEN word = 'carts' AND most > 0 THEN '/carts?limit=' || most || '&sort=desc'
        ELSE '/carts'
    END AS request_path,
    format('shop/{0}/snapshot_date={1}/ingestion_ts={2}/{0}_{1}_{2}.json', word, day, millis) AS object_key
FROM calls
WHERE word <> ''
