SELECT
    row_number() OVER (ORDER BY snapshot_month DESC, cart_id, product_id, snapshot_date) AS row_rank,
    snapshot_month, snapshot_date, cart_id, product_id, user_id, us_region,
    product_title, category, quantity, unit_price, line_revenue
FROM gold_fact_cart_items
