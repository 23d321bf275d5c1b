WITH monthly AS (
    SELECT
        product_id, strftime(snapshot_date, '%Y-%m') AS snapshot_month,
        (sum(round(price * 1e6)::HUGEINT) + 5000 * count(price)) // (10000 * count(price)) / 100 AS avg_price,
        min(price) AS min_price, max(price) AS max_price,
        (sum(round(rating_rate * 1e6)::HUGEINT) + 5000 * count(rating_rate)) // (10000 * count(rating_rate)) / 100
            AS avg_rating,
        max(rating_count) AS rating_count
    FROM silver_products
    GROUP BY ALL
), paired AS (
    SELECT
        *,
        lag(avg_price) OVER (PARTITION BY product_id ORDER BY snapshot_month) AS prev_avg_price,
        nullif(round(prev_avg_price * 100)::BIGINT, 0) AS base,
        round(avg_price * 100)::BIGINT - base AS rise
    FROM monthly
)
SELECT * EXCLUDE (base, rise), sign(rise) * ((abs(rise) * 20000 + base) // (2 * base)) / 100 AS price_change_pct
FROM paired
