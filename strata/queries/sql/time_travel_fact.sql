SELECT
    read_as, snapshot_month, version_no,
    count(*) AS n_lines, sum(quantity)::BIGINT AS units_sold, sum(line_revenue::DECIMAL(18, 2))::DOUBLE AS revenue
FROM (
    SELECT 'by_version' AS read_as, 1 AS version_no, * FROM fact_before_january
    UNION ALL SELECT 'by_time', 2, * FROM fact_before_march
    UNION ALL SELECT 'current', 3, * FROM fact_before_may
)
GROUP BY ALL
