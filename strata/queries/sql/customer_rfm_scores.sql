WITH customers AS (
    SELECT
        user_id,
        ((SELECT max(snapshot_date) FROM gold_fact_cart_items) - max(snapshot_date))::INT AS recency_days,
        count(DISTINCT cart_id) AS n_carts,
        coalesce(sum(line_revenue::DECIMAL(18, 2))::DOUBLE, 0) AS revenue
    FROM (SELECT * FROM gold_fact_cart_items QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY cart_id))
    GROUP BY user_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY n_carts) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
