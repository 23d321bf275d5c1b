SELECT metric, label_set, evaluated_at, count(*) AS n_series, sum(reading) AS total
FROM (
    SELECT * FROM samples_by_minute
    WHERE NOT ends_with(metric, '_total')
    QUALIFY sampled_at = max(sampled_at) OVER (PARTITION BY metric, job, instance, label_set, evaluated_at)
)
GROUP BY ALL
