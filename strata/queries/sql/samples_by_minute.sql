SELECT * FROM (
    SELECT DISTINCT *,
        make_timestamptz((epoch_us(sampled_at) // 60000000 + unnest(range(6))) * 60000000) AS evaluated_at
    FROM metric_samples
    WHERE isfinite(reading)
)
WHERE sampled_at <= evaluated_at AND sampled_at > evaluated_at - INTERVAL 5 MINUTE
