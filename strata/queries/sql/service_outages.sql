SELECT
    job, instance,
    min(sampled_at) AS started_at,
    max(sampled_at) FILTER (reading = 1) AS recovered_at,
    count(*) FILTER (reading <> 1) AS n_samples,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM (SELECT *, count(*) FILTER (reading = 1) OVER (PARTITION BY job, instance ORDER BY sampled_at DESC) AS run
    FROM heartbeats)
GROUP BY job, instance, run
HAVING n_samples > 0
