SELECT
    grouping(snapshot_month, category, us_region)::INT AS rollup_level, snapshot_month, category, us_region,
    count(*) AS n_lines,
    count(DISTINCT cart_id) AS n_carts,
    count(DISTINCT user_id) AS n_customers,
    sum(quantity)::BIGINT AS units_sold,
    sum(line_revenue::DECIMAL(18, 2))::DOUBLE AS revenue
FROM gold_fact_cart_items
GROUP BY CUBE (snapshot_month, category, us_region)
HAVING count(*) > 0
