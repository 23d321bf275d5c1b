WITH winners AS (
    SELECT * FROM carts_raw
    WHERE id IS NOT NULL AND userid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY ingestion_ts DESC, record_no DESC) = 1
)
SELECT
    id AS cart_id, entry.productid AS product_id, snapshot_date, userid AS user_id,
    CASE WHEN regexp_full_match(date[:11], '\d{4}-\d\d-\d\d[T ]?') THEN try_cast(date[:10] AS DATE) END AS cart_date,
    sum(entry.quantity)::BIGINT AS quantity
FROM (SELECT *, unnest(products) AS entry FROM winners)
WHERE entry.productid IS NOT NULL AND entry.quantity > 0
GROUP BY ALL
