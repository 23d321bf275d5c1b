SELECT snapshot_month, category, product_id, sum(quantity) AS units, sum(round(line_revenue * 100)::BIGINT) AS cents
FROM gold_fact_cart_items
WHERE line_revenue IS NOT NULL
GROUP BY ALL
