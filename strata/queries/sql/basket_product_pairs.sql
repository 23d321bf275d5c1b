WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_members)
SELECT
    a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) / a.n AS confidence,
    count(*) * (SELECT count(DISTINCT cart_id) FROM basket_members) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING count(*) >= 3
