WITH banded AS (
    SELECT
        strftime(snapshot_date, '%Y-%m') AS snapshot_month,
        CASE
            WHEN n_distinct_products >= 10 THEN '10+'
            WHEN n_distinct_products >= 5 THEN '5-9'
            WHEN n_distinct_products >= 2 THEN '2-4'
            WHEN n_distinct_products = 1 THEN '1'
            ELSE 'empty'
        END AS size_band,
        count(*) AS n_carts,
        coalesce(sum(total_quantity), 0)::BIGINT AS units
    FROM cart_snapshots
    LEFT JOIN silver_carts USING (cart_id, snapshot_date)
    GROUP BY ALL
)
SELECT *, n_carts / sum(n_carts) OVER (PARTITION BY snapshot_month) AS cart_share FROM banded
