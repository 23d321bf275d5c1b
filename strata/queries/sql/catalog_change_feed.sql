WITH calendar AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS date_before FROM silver_products
    GROUP BY snapshot_date
), old AS (
    SELECT calendar.snapshot_date, product_id, title, category, price
    FROM silver_products JOIN calendar ON silver_products.snapshot_date = date_before
)
SELECT
    snapshot_date, product_id,
    CASE WHEN old.price IS NULL THEN 'added' WHEN new.price IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    old.title AS old_title, new.title AS new_title, old.category AS old_category, new.category AS new_category,
    old.price AS old_price, new.price AS new_price
FROM old FULL JOIN silver_products AS new USING (snapshot_date, product_id)
WHERE old.title IS DISTINCT FROM new.title OR old.category IS DISTINCT FROM new.category
    OR old.price IS DISTINCT FROM new.price
