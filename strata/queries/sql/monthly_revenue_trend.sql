SELECT *, (round(revenue * 200)::HUGEINT + cart_category_count) // (2 * cart_category_count) / 100 AS avg_basket
FROM (
    SELECT
        snapshot_month, sum(revenue::DECIMAL(18, 2))::DOUBLE AS revenue,
        sum(units_sold)::BIGINT AS units_sold, sum(n_carts)::BIGINT AS cart_category_count
    FROM gold_sales_by_category_month
    GROUP BY snapshot_month
)
