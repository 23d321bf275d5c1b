SELECT category, us_region, sum(line_revenue::DECIMAL(18, 2))::DOUBLE AS revenue, sum(quantity)::BIGINT AS units
FROM gold_fact_cart_items
GROUP BY ALL
