WITH active AS (
    SELECT DISTINCT arg_min(user_id, snapshot_date) AS user_id, date_trunc('month', min(snapshot_date)) AS month
    FROM silver_cart_items
    GROUP BY cart_id
), judged AS (
    SELECT
        month,
        EXISTS (SELECT 1 FROM active e WHERE e.user_id = a.user_id AND e.month < a.month) AS is_known,
        EXISTS (SELECT 1 FROM active e WHERE e.user_id = a.user_id AND e.month + INTERVAL 1 MONTH = a.month) AS stayed
    FROM active a
), lapsed AS (
    SELECT user_id, month + INTERVAL 1 MONTH AS month FROM active
    EXCEPT
    SELECT user_id, month FROM active
), calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(snapshot_date)), max(snapshot_date), INTERVAL 1 MONTH))
        AS month
    FROM silver_cart_items
)
SELECT
    strftime(month, '%Y-%m') AS snapshot_month,
    count(stayed) AS n_active,
    count(*) FILTER (NOT is_known) AS n_new,
    count(*) FILTER (stayed) AS n_retained,
    count(*) FILTER (is_known AND NOT stayed) AS n_won_back,
    (SELECT count(*) FROM lapsed WHERE lapsed.month = calendar.month) AS n_lapsed
FROM calendar LEFT JOIN judged USING (month)
GROUP BY month
