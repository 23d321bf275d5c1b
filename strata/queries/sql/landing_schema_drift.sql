SELECT
    source_domain,
    regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g') AS field_path,
    CASE
        WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN node.type = 'VARCHAR' THEN 'string'
        ELSE lower(node.type)
    END AS json_type,
    count(*) AS n_values,
    min(snapshot_date) AS first_snapshot,
    max(snapshot_date) AS last_snapshot
FROM landed_records, json_tree(record) AS node
WHERE node.fullkey <> '$'
GROUP BY ALL
