WITH steps AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY cart_id ORDER BY snapshot_date) AS previous_date
    FROM cart_snapshots
    QUALIFY previous_date IS NOT NULL
), old_lines AS (
    SELECT steps.*, product_id, quantity
    FROM steps
    JOIN silver_cart_items AS items ON items.cart_id = steps.cart_id AND items.snapshot_date = steps.previous_date
), new_lines AS (
    SELECT steps.*, product_id, quantity FROM steps JOIN silver_cart_items USING (cart_id, snapshot_date)
)
SELECT
    cart_id, snapshot_date, previous_date, product_id,
    coalesce(old_lines.quantity, 0) AS old_quantity,
    coalesce(new_lines.quantity, 0) AS new_quantity,
    CASE
        WHEN old_lines.quantity IS NULL THEN 'added'
        WHEN new_lines.quantity IS NULL THEN 'removed'
        ELSE if(new_quantity > old_quantity, 'increased', 'decreased')
    END AS edit
FROM old_lines
FULL JOIN new_lines USING (cart_id, snapshot_date, previous_date, product_id)
WHERE old_quantity != new_quantity
