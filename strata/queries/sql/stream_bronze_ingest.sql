SELECT source_domain, snapshot_date, count(*) AS n_records, count(DISTINCT id) AS n_ids,
    count(*) - count(id) AS n_null_ids
FROM (
    SELECT 'products' AS source_domain, snapshot_date, id FROM bronze_ingest_products
    UNION ALL SELECT 'users', snapshot_date, id FROM bronze_ingest_users
    UNION ALL SELECT 'carts', snapshot_date, id FROM bronze_ingest_carts
)
GROUP BY ALL
