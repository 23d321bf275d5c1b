SELECT
    snapshot_date,
    CASE
        WHEN old.quantity IS NULL THEN 'added'
        WHEN new.quantity IS NULL THEN 'removed'
        WHEN old::VARCHAR = new::VARCHAR THEN 'same'
        ELSE 'changed'
    END AS change_type,
    count(*) AS n_lines,
    coalesce(sum(old.line_revenue::DECIMAL(18, 2))::DOUBLE, 0) AS main_revenue,
    coalesce(sum(new.line_revenue::DECIMAL(18, 2))::DOUBLE, 0) AS branch_revenue
FROM fact_before_march AS old FULL JOIN gold_fact_cart_items AS new USING (cart_id, product_id, snapshot_date)
GROUP BY ALL
