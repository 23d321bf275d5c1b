WITH RECURSIVE bins(opened_at) AS (
    SELECT min(received_at) FROM landed_responses
    UNION ALL
    SELECT (SELECT min(received_at) FROM landed_responses WHERE received_at >= opened_at + INTERVAL 20 SECOND)
    FROM bins
    WHERE opened_at IS NOT NULL
)
SELECT
    opened_at,
    count(*) AS n_files,
    count(DISTINCT source_domain) AS n_domains,
    sum(strlen(body))::BIGINT AS n_bytes,
    count(*) FILTER (notify_run) AS n_notifying
FROM landed_responses
JOIN bins ON received_at >= opened_at AND received_at < opened_at + INTERVAL 20 SECOND
LEFT JOIN ingest_requests USING (request_id)
GROUP BY opened_at
