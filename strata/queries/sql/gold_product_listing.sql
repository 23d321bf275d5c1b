SELECT
    row_number() OVER (ORDER BY category NULLS LAST, product_id) AS row_rank,
    product_id, title, category, price, avg_price_6m, avg_rating_6m, first_seen_date, last_seen_date
FROM gold_dim_products
