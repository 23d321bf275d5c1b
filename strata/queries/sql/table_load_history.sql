SELECT
    source_domain, batch_id,
    row_number() OVER in_order::INT AS version_no,
    lag(batch_id) OVER in_order AS parent_batch_id,
    max(loaded_at) AS committed_at,
    count(*) AS n_added,
    sum(count(*)) OVER in_order::BIGINT AS n_total,
    count(DISTINCT snapshot_date) AS n_snapshots,
    min(snapshot_date) AS first_snapshot,
    max(snapshot_date) AS last_snapshot
FROM raw_records
GROUP BY source_domain, batch_id
WINDOW in_order AS (PARTITION BY source_domain ORDER BY max(loaded_at), batch_id)
