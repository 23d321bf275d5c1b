SELECT
    window_start, source_domain,
    count(*) AS n_responses,
    count(*) FILTER (status_code IS NULL OR status_code <> 200) AS n_errors,
    coalesce(sum(strlen(body)), 0)::BIGINT AS n_bytes,
    count(*) / 300 AS per_second
FROM (
    SELECT *, make_timestamptz((epoch_us(received_at) // 60000000 - unnest(range(5))) * 60000000) AS window_start
    FROM checked_responses
)
GROUP BY window_start, source_domain
