WITH products_raw AS (SELECT * FROM main.products_raw WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
    users_raw AS (SELECT * FROM main.users_raw WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
    carts_raw AS (SELECT * FROM main.carts_raw WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT * FROM {gold_fact_cart_items}
