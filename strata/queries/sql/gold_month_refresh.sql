SELECT
    *,
    snapshot_month IN (
        SELECT strftime(snapshot_date, '%Y-%m') FROM carts_raw WHERE loaded_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
    ) AS is_refreshed
FROM gold_sales_by_category_month
