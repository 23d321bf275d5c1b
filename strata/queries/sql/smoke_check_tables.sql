SELECT
    stage, layer, table_name,
    CASE WHEN stored IS NULL THEN 'missing' WHEN stored = 0 THEN 'empty' ELSE 'ok' END AS status,
    stored AS n_rows,
    status = 'missing' OR (status = 'empty' AND layer <> 'bronze') AS is_error
FROM (
    SELECT 'before_gold' AS stage, layer, table_name, if(layer = 'gold', NULL, n_rows) AS stored FROM table_sizes
    UNION ALL SELECT 'after_gold', layer, table_name, n_rows FROM table_sizes
)
