SELECT
    snapshot_month, us_region,
    row_number() OVER (PARTITION BY snapshot_month ORDER BY revenue DESC NULLS LAST, us_region NULLS LAST)::INT
        AS month_rank,
    revenue, units_sold, n_customers
FROM gold_sales_by_region_month
