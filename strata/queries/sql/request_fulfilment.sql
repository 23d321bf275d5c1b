WITH asked AS (
    SELECT DISTINCT request_id, source_domain, true AS was_requested FROM ingest_request_fanout
), answered AS (
    SELECT
        *,
        count(*) OVER one_call AS n_attempts,
        count(*) FILTER (status_code BETWEEN 500 AND 599) OVER one_call AS n_retryable
    FROM checked_responses
    WINDOW one_call AS (PARTITION BY request_id, source_domain)
    QUALIFY row_number() OVER (one_call ORDER BY received_at DESC, response_id DESC) = 1
)
SELECT
    request_id, source_domain,
    coalesce(was_requested, false) AS was_requested,
    coalesce(n_attempts, 0) AS n_attempts,
    coalesce(n_retryable, 0) AS n_retryable,
    status_code AS final_status,
    CASE
        WHEN response_id IS NULL THEN 'unanswered'
        WHEN status_code = 200 THEN 'ok'
        WHEN status_code BETWEEN 500 AND 599 THEN 'retry'
        ELSE 'failure'
    END AS final_route,
    epoch_us(received_at) // 1000 - epoch_us(requested_at) // 1000 AS elapsed_ms
FROM asked FULL JOIN answered USING (request_id, source_domain)
