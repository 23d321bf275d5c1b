WITH last_of_month AS (
    SELECT * FROM gold_fact_cart_items
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY cart_id, snapshot_month)
)
SELECT
    snapshot_month,
    count(DISTINCT cart_id) AS n_carts,
    count(DISTINCT user_id) AS n_customers,
    sum(quantity)::BIGINT AS units_sold,
    sum(line_revenue::DECIMAL(18, 2))::DOUBLE AS revenue,
    (round(revenue * 200)::HUGEINT + n_carts) // (2 * n_carts) / 100 AS revenue_per_cart
FROM last_of_month
GROUP BY snapshot_month
