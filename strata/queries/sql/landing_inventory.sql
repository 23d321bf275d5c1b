SELECT
    source_domain, snapshot_date,
    count(*) AS n_files,
    sum(strlen(body))::BIGINT AS n_bytes,
    coalesce(sum(len(records)), 0)::BIGINT AS n_records,
    count(*) - count(records) AS n_unreadable,
    count(*) - count(DISTINCT body) AS n_repeats
FROM landed_files
GROUP BY ALL
