WITH polls AS (
    SELECT
        make_timestamptz((epoch_us(last_modified) + 899999999) // 900000000 * 900000000) AS poll_at,
        max(last_modified) AS new_mark,
        count(*) AS n_new
    FROM landing_objects
    WHERE starts_with(object_key, 'shop/') AND ends_with(object_key, '.json') AND epoch_us(last_modified) > 0
    GROUP BY poll_at
)
SELECT poll_at, lag(new_mark, 1, make_timestamptz(0)) OVER (ORDER BY poll_at) AS previous_mark, new_mark, n_new
FROM polls
