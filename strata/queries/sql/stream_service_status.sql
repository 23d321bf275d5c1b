SELECT *, count(*) FILTER (status = 'up') OVER () AS n_up
FROM (
    SELECT
        job, instance, max(sampled_at) AS last_sample_at, max(sampled_at) FILTER (reading = 1) AS last_up_at,
        CASE
            WHEN max(sampled_at) <= (SELECT max(sampled_at) FROM heartbeats) - INTERVAL 5 MINUTE THEN 'stale'
            WHEN arg_max(reading, sampled_at) = 1 THEN 'up'
            ELSE 'down'
        END AS status
    FROM heartbeats
    GROUP BY job, instance
)
