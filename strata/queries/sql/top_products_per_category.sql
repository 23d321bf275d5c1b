SELECT
    snapshot_month, category, row_number() OVER (peers ORDER BY cents DESC, product_id)::INT AS row_rank, product_id,
    units::BIGINT AS units_sold, cents / 100 AS revenue, cents / nullif(sum(cents) OVER peers, 0) AS revenue_share
FROM product_month_sales
WINDOW peers AS (PARTITION BY snapshot_month, category)
QUALIFY row_rank <= 5
