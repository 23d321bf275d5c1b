SELECT
    present.snapshot_month,
    past.us_region AS region_then,
    present.us_region AS region_now,
    count(DISTINCT cart_id) AS n_carts,
    count(DISTINCT present.user_id) AS n_customers,
    sum(present.quantity)::BIGINT AS units_sold,
    sum(round(present.line_revenue * 100)::BIGINT)::BIGINT / 100 AS revenue
FROM gold_fact_cart_items present
JOIN fact_point_in_time past USING (cart_id, product_id, snapshot_date)
WHERE past.us_region != present.us_region
GROUP BY ALL
