SELECT source_domain, snapshot_date, count(*) AS n_rows FROM raw_records GROUP BY ALL
