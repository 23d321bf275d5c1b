WITH valid AS (
    SELECT 'products' AS source_domain, id, snapshot_date, batch_id, loaded_at, ingestion_ts, record_no,
        dense_rank() OVER (ORDER BY title, price, category, description, image, rating) AS content
    FROM products_raw
    WHERE id IS NOT NULL AND price >= 0 AND isfinite(price)
    UNION ALL
    SELECT 'users', id, snapshot_date, batch_id, loaded_at, ingestion_ts, record_no,
        dense_rank() OVER (ORDER BY email, username, phone, name, address)
    FROM users_raw
    WHERE id IS NOT NULL
    UNION ALL
    SELECT 'carts', id, snapshot_date, batch_id, loaded_at, ingestion_ts, record_no,
        dense_rank() OVER (ORDER BY userid, date, products)
    FROM carts_raw
    WHERE id IS NOT NULL AND userid IS NOT NULL
), ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY ingestion_ts, record_no) AS version FROM valid
), offers AS (
    SELECT source_domain, id, snapshot_date, batch_id,
        max(loaded_at) AS loaded_at, max(version) AS offered, arg_max(content, version) AS offered_content
    FROM ranked
    GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN max(offered) OVER earlier IS NULL THEN 'first'
        WHEN offered <= max(offered) OVER earlier THEN 'stale'
        WHEN offered_content = arg_max(offered_content, offered) OVER earlier THEN 'unchanged'
        ELSE 'corrected'
    END AS effect
    FROM offers
    WINDOW earlier AS (
        PARTITION BY source_domain, id, snapshot_date ORDER BY loaded_at, batch_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    source_domain,
    batch_id,
    count(*) FILTER (effect = 'first') AS n_first,
    count(*) FILTER (effect = 'stale') AS n_stale,
    count(*) FILTER (effect = 'unchanged') AS n_unchanged,
    count(*) FILTER (effect = 'corrected') AS n_corrected,
    (max(make_timestamp(epoch_us(loaded_at))::DATE - snapshot_date) FILTER (effect = 'corrected'))::INT
        AS max_correction_days
FROM judged
GROUP BY ALL
