SELECT
    us_region, snapshot_month,
    count(DISTINCT cart_id) AS n_carts,
    count(DISTINCT user_id) AS n_customers,
    sum(quantity)::BIGINT AS units_sold,
    sum(line_revenue::DECIMAL(18, 2))::DOUBLE AS revenue
FROM gold_fact_cart_items
GROUP BY ALL
