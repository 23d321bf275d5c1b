WITH scheduled AS (
    SELECT unnest(['products', 'users', 'carts']) AS source_domain, DATE '2026-03-30' - 7 * back::INT AS snapshot_date,
        back
    FROM range(26) AS weeks(back)
), delayed AS (
    SELECT *, make_timestamp(epoch_us(ingestion_ts))::DATE - snapshot_date AS delay FROM raw_records
)
SELECT
    source_domain, snapshot_date,
    CASE WHEN count(record_no) = 0 THEN 'missing' WHEN count(back) = 0 THEN 'unscheduled' ELSE 'present' END AS status,
    count(DISTINCT id) AS n_entities,
    count(DISTINCT record_no) FILTER (delay > 0) AS n_late_records,
    min(delay)::INT AS min_delay_days,
    max(delay)::INT AS max_delay_days
FROM delayed FULL JOIN scheduled USING (source_domain, snapshot_date)
GROUP BY source_domain, snapshot_date
