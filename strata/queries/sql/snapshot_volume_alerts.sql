WITH counted AS (
    SELECT 'products' AS source_domain, snapshot_date, count(*) AS n_entities FROM silver_products GROUP BY ALL
    UNION ALL
    SELECT 'users', snapshot_date, count(*) FROM silver_users GROUP BY ALL
    UNION ALL
    SELECT 'carts', snapshot_date, count(*) FROM silver_carts GROUP BY ALL
), volumes AS (
    SELECT source_domain, snapshot_date, coalesce(counted.n_entities, 0) AS n_entities
    FROM snapshot_coverage LEFT JOIN counted USING (source_domain, snapshot_date)
    QUALIFY bool_or(status != 'missing') OVER (PARTITION BY source_domain ORDER BY snapshot_date)
)
SELECT
    *,
    median(n_entities) OVER earlier AS n_expected,
    coalesce(n_entities NOT BETWEEN 0.75 * n_expected AND 1.25 * n_expected, false) AS is_alert
FROM volumes
WINDOW earlier AS (PARTITION BY source_domain ORDER BY snapshot_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
