WITH latencies AS (
    SELECT
        strftime(make_timestamp(epoch_us(received_at)), '%Y-%m') AS received_month,
        source_domain,
        count(*) AS n_responses,
        list_sort(list(epoch_us(received_at) // 1000 - epoch_us(requested_at) // 1000)) AS sorted
    FROM (SELECT DISTINCT * FROM api_responses WHERE status_code = 200)
    GROUP BY ALL
)
SELECT
    received_month, source_domain, n_responses,
    sorted[(n_responses * 50 + 99) // 100] AS p50_ms,
    sorted[(n_responses * 95 + 99) // 100] AS p95_ms,
    sorted[(n_responses * 99 + 99) // 100] AS p99_ms,
    sorted[-1] AS max_ms
FROM latencies
