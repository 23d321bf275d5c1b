WITH movers AS (
    SELECT
        product_id, min(avg_price) AS min_avg_price, max(avg_price) AS max_avg_price,
        (max_avg_price::DECIMAL(18, 2) - min_avg_price::DECIMAL(18, 2))::DOUBLE AS amplitude,
        max(abs(price_change_pct)) AS max_abs_change_pct
    FROM gold_product_price_history
    GROUP BY product_id
)
SELECT product_id, row_number() OVER (ORDER BY amplitude DESC, product_id)::INT AS row_rank, * EXCLUDE (product_id)
FROM movers
WHERE amplitude <> 0
QUALIFY row_rank <= 15
