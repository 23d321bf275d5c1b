WITH calendar AS (
    SELECT snapshot_month AS month, lag(snapshot_month) OVER (ORDER BY snapshot_month) AS month_before
    FROM product_month_sales
    GROUP BY snapshot_month
    QUALIFY month_before IS NOT NULL
), compared AS (
    SELECT
        month, category,
        max(units) FILTER (snapshot_month = month_before) AS q0,
        max(cents) FILTER (snapshot_month = month_before) AS r0,
        max(units) FILTER (snapshot_month = month) AS q1, max(cents) FILTER (snapshot_month = month) AS r1,
        sign(q1 - q0) * ((2 * abs(q1 - q0) * r0 + q0) // (2 * q0)) AS volume
    FROM product_month_sales JOIN calendar ON snapshot_month IN (month, month_before)
    GROUP BY month, category, product_id
)
SELECT
    month AS snapshot_month, category,
    coalesce(sum(volume), 0) / 100 AS volume_effect,
    coalesce(sum(r1 - r0 - volume), 0) / 100 AS price_effect,
    coalesce(sum(r1) FILTER (q0 IS NULL), 0) / 100 AS new_effect,
    coalesce(sum(-r0) FILTER (q1 IS NULL), 0) / 100 AS lost_effect,
    (coalesce(sum(r1), 0) - coalesce(sum(r0), 0)) / 100 AS revenue_change
FROM compared
GROUP BY ALL
