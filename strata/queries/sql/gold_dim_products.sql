WITH life AS (
    SELECT
        product_id,
        min(snapshot_date) AS first_seen_date,
        max(snapshot_date) AS last_seen_date,
        (sum(round(price * 1e6)::HUGEINT) + 5000 * count(price)) // (10000 * count(price)) / 100 AS avg_price_6m,
        (sum(round(rating_rate * 1e6)::HUGEINT) + 5000 * count(rating_rate)) // (10000 * count(rating_rate)) / 100
            AS avg_rating_6m
    FROM silver_products
    GROUP BY product_id
)
SELECT product_id, title, category, price, price_band, rating_rate, rating_count, image_url, life.* EXCLUDE (product_id)
FROM silver_products JOIN life USING (product_id)
WHERE snapshot_date = last_seen_date
