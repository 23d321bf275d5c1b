SELECT 'dim_products' AS table_name, count(*) AS n_rows, NULL::BIGINT AS n_months, NULL::DOUBLE AS revenue
FROM gold_dim_products
UNION ALL SELECT 'dim_users', count(*), NULL, NULL FROM gold_dim_users
UNION ALL SELECT 'fact_cart_items', count(*), count(DISTINCT snapshot_month), sum(line_revenue::DECIMAL(18, 2))::DOUBLE
    FROM gold_fact_cart_items
UNION ALL SELECT 'agg_sales_by_category_month', count(*), count(DISTINCT snapshot_month),
    sum(revenue::DECIMAL(18, 2))::DOUBLE
    FROM gold_sales_by_category_month
UNION ALL SELECT 'agg_sales_by_region_month', count(*), count(DISTINCT snapshot_month),
    sum(revenue::DECIMAL(18, 2))::DOUBLE
    FROM gold_sales_by_region_month
UNION ALL SELECT 'agg_product_price_history', count(*), count(DISTINCT snapshot_month), NULL
FROM gold_product_price_history
