WITH timeline AS (
    SELECT
        product_id, snapshot_date, category, price,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date) AS step
    FROM silver_products
    LEFT JOIN silver_cart_items USING (product_id, snapshot_date)
    GROUP BY product_id, snapshot_date, category, price
)
SELECT
    offer.product_id, offer.snapshot_date, offer.category,
    earlier.price AS regular_price, offer.price AS offer_price,
    earlier.units AS units_before, offer.units AS units_during, later.units AS units_after
FROM timeline AS offer
JOIN timeline AS earlier ON earlier.product_id = offer.product_id AND earlier.step = offer.step - 1
JOIN timeline AS later ON later.product_id = offer.product_id AND later.step = offer.step + 1
WHERE earlier.price > 0
    AND offer.price::VARCHAR::DECIMAL(34, 16) * 100 <= earlier.price::VARCHAR::DECIMAL(34, 16) * 95
    AND later.price >= earlier.price
