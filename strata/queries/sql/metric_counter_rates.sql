SELECT
    metric, job, instance, label_set, evaluated_at,
    count(*) AS n_samples,
    sum(if(reading < earlier, reading, reading - earlier)) AS increase,
    increase / ((epoch_us(max(sampled_at)) - epoch_us(min(sampled_at))) / 1e6) AS per_second
FROM (
    SELECT *, lag(reading) OVER (PARTITION BY metric, job, instance, label_set, evaluated_at ORDER BY sampled_at)
        AS earlier
    FROM samples_by_minute
    WHERE ends_with(metric, '_total')
)
GROUP BY metric, job, instance, label_set, evaluated_at
HAVING count(*) >= 2
