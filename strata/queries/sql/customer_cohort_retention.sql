WITH opened AS (
    SELECT cart_id, arg_min(user_id, snapshot_date) AS user_id, min(snapshot_date) AS day FROM silver_cart_items
    GROUP BY cart_id
), cohorts AS (
    SELECT user_id, min(day) AS first_day, count(*) OVER (PARTITION BY strftime(min(day), '%Y-%m')) AS cohort_size
    FROM opened
    GROUP BY user_id
)
SELECT
    strftime(first_day, '%Y-%m') AS cohort_month, date_diff('month', first_day, day)::INT AS months_since,
    count(*) AS n_carts, count(DISTINCT user_id) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM opened JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_since, cohort_size
