SELECT
    job, instance,
    time_bucket(INTERVAL 1 HOUR, sampled_at) AS hour_start,
    count(*) AS n_samples,
    count(*) FILTER (reading = 1) AS n_up,
    n_up / n_samples AS availability,
    n_up * 100 >= n_samples * 99 AS meets_objective
FROM heartbeats
GROUP BY job, instance, hour_start
