WITH products_raw AS (SELECT *, (source_file, record_hash) AS record_no FROM bronze_ingest_products),
    users_raw AS (SELECT *, (source_file, record_hash) AS record_no FROM bronze_ingest_users),
    carts_raw AS (SELECT *, (source_file, record_hash) AS record_no FROM bronze_ingest_carts)
SELECT
    snapshot_month, category, us_region,
    count(*) AS n_lines,
    count(DISTINCT cart_id) AS n_carts,
    count(DISTINCT user_id) AS n_customers,
    sum(quantity)::BIGINT AS units_sold,
    sum(line_revenue::DECIMAL(18, 2))::DOUBLE AS revenue
FROM {gold_fact_cart_items}
GROUP BY ALL
