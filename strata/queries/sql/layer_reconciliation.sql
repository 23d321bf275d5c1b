WITH judged AS (
    SELECT
        source_domain, snapshot_date,
        count(*) AS n_records,
        count(reason) AS n_refused,
        count(DISTINCT id) FILTER (reason IS NULL) AS n_winners
    FROM judged_records
    GROUP BY ALL
), headers AS (
    SELECT 'carts' AS source_domain, snapshot_date, count(*) AS n_headers FROM silver_carts GROUP BY snapshot_date
)
SELECT
    source_domain, snapshot_date,
    n_rows AS n_raw,
    n_rows - n_records AS n_copies,
    n_refused,
    n_records - n_refused - n_winners AS n_superseded,
    if(source_domain = 'carts', n_winners - coalesce(n_headers, 0), 0) AS n_emptied,
    n_winners - n_emptied AS n_silver
FROM bronze_volumetry
JOIN judged USING (source_domain, snapshot_date)
LEFT JOIN headers USING (source_domain, snapshot_date)
