WITH RECURSIVE everything AS (
    SELECT count(DISTINCT cart_id) AS n_all, greatest(5, n_all / 1000) AS needed FROM basket_members
), held(cart_id, products) AS (
    SELECT cart_id, [product_id] FROM basket_members
    UNION ALL
    SELECT cart_id, list_append(products, product_id)
    FROM held JOIN basket_members USING (cart_id), everything
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= needed
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size, count(*) AS n_baskets,
    count(*) / n_all AS support
FROM held, everything
WHERE len(products) > 1
GROUP BY products, n_all
