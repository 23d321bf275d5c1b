WITH centred AS (
    SELECT
        category, product_id,
        ln(price) - avg(ln(price)) OVER same_product AS x,
        ln(quantity) - avg(ln(quantity)) OVER same_product AS y,
        price > min(price) OVER same_product AS varies
    FROM (SELECT * FROM silver_cart_items QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY cart_id))
    JOIN silver_products USING (product_id, snapshot_date)
    WHERE price > 0
    WINDOW same_product AS (PARTITION BY category, product_id)
)
SELECT
    category, count(*) AS n_lines, count(DISTINCT product_id) AS n_products,
    CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY category
