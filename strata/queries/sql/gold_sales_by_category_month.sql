SELECT
    category, snapshot_month,
    count(DISTINCT cart_id) AS n_carts,
    count(DISTINCT user_id) AS n_customers,
    sum(quantity)::BIGINT AS units_sold,
    sum(line_revenue::DECIMAL(18, 2))::DOUBLE AS revenue,
    (sum(round(line_revenue * 1e6)::HUGEINT) + 5000 * count(line_revenue)) // (10000 * count(line_revenue)) / 100
        AS avg_line_revenue,
    (round(revenue * 200)::HUGEINT + n_carts) // (2 * n_carts) / 100 AS revenue_per_cart
FROM gold_fact_cart_items
GROUP BY category, snapshot_month
