SELECT
    category, count(*) AS n_products,
    (sum(round(price * 1e6)::HUGEINT) + 5000 * count(price)) // (10000 * count(price)) / 100 AS avg_price,
    (sum(round(avg_rating_6m * 1e6)::HUGEINT) + 5000 * count(avg_rating_6m)) // (10000 * count(avg_rating_6m)) / 100
        AS avg_rating,
    min(price) AS min_price, max(price) AS max_price
FROM gold_dim_products
GROUP BY category
