WITH current_records AS (
    SELECT * FROM raw_records
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY source_domain)
        AND id IS NOT NULL
        AND row_number() OVER (
            PARTITION BY source_domain, id, snapshot_date ORDER BY ingestion_ts DESC, record_no DESC
        ) = 1
), weeks AS (
    SELECT
        DATE '2026-03-30' - (7 * (26 - week))::INT AS snapshot_date,
        greatest(round_even((SELECT count(*) FROM current_records WHERE source_domain = 'carts') * week / 26, 0),
            1)::BIGINT AS cart_limit
    FROM range(1, 27) AS numbered(week)
), replayed AS (
    SELECT ranked.* REPLACE (weeks.snapshot_date AS snapshot_date)
    FROM (SELECT *, row_number() OVER (PARTITION BY source_domain ORDER BY id DESC) AS place FROM current_records)
        AS ranked
    JOIN weeks ON source_domain <> 'carts' OR place <= cart_limit
), totals AS (
    WITH products_raw AS (SELECT * FROM replayed WHERE source_domain = 'products'),
        users_raw AS (SELECT * FROM replayed WHERE source_domain = 'users'),
        carts_raw AS (SELECT * FROM replayed WHERE source_domain = 'carts')
    SELECT snapshot_date, product_id FROM {silver_products}
    UNION ALL BY NAME SELECT snapshot_date, user_id FROM {silver_users}
    UNION ALL BY NAME SELECT snapshot_date, cart_id FROM {silver_carts}
    UNION ALL BY NAME SELECT snapshot_date, quantity, line_revenue FROM {gold_fact_cart_items}
)
SELECT
    snapshot_date, cart_limit,
    count(product_id) AS n_products, count(user_id) AS n_users, count(cart_id) AS n_carts,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(line_revenue::DECIMAL(18, 2))::DOUBLE, 0) AS revenue
FROM weeks LEFT JOIN totals USING (snapshot_date)
GROUP BY ALL
