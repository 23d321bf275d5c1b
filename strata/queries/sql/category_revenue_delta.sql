SELECT
    category, snapshot_month, revenue,
    lag(revenue) OVER (PARTITION BY category ORDER BY snapshot_month) AS prev_revenue,
    (revenue::DECIMAL(18, 2) - prev_revenue::DECIMAL(18, 2))::DOUBLE AS delta
FROM gold_sales_by_category_month
