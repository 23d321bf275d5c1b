WITH earnings AS (
    SELECT product_id, sum(cents) AS cents FROM product_month_sales GROUP BY product_id
), ranked AS (
    SELECT *, sum(cents) OVER () AS all_cents, all_cents - sum(cents) OVER (ORDER BY cents) AS ahead FROM earnings
)
SELECT
    product_id,
    cents / 100 AS revenue,
    ahead / nullif(all_cents, 0) AS share_ahead,
    CASE WHEN ahead * 100 < all_cents * 80 THEN 'A' WHEN ahead * 100 < all_cents * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
