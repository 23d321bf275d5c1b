SELECT
    request.request_id, response_id, request.requested_at, source_domain,
    epoch_us(received_at) // 1000 - epoch_us(request.requested_at) // 1000 AS latency_ms
FROM ingest_requests AS request
LEFT JOIN checked_responses AS response
    ON response.request_id = request.request_id
    AND status_code = 200
    AND received_at BETWEEN request.requested_at AND request.requested_at + INTERVAL 10 MINUTE
