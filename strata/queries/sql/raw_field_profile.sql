WITH products AS (
    SELECT
        snapshot_date, id, title, price, category, description, image,
        rating.rate AS "rating.rate", rating.count AS "rating.count"
    FROM products_raw
), users AS (
    SELECT
        snapshot_date, id, email, username, phone,
        name.firstname AS "name.firstname", name.lastname AS "name.lastname",
        address.city AS "address.city", address.street AS "address.street",
        address.number AS "address.number", address.zipcode AS "address.zipcode",
        address.geolocation.lat AS "address.geolocation.lat", address.geolocation.long AS "address.geolocation.long"
    FROM users_raw
), carts AS (
    SELECT snapshot_date, id, userid, date, repeat('x', len(products)) AS products FROM carts_raw
), cells AS (
    SELECT 'products' AS source_domain, * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE snapshot_date)))
    UNION ALL
    SELECT 'users', * FROM (SELECT COLUMNS(*)::VARCHAR FROM users)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE snapshot_date)))
    UNION ALL
    SELECT 'carts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM carts)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE snapshot_date)))
)
SELECT
    source_domain, snapshot_date::DATE AS snapshot_date, field,
    count(*) AS n_rows,
    count(*) - count(cell) AS n_null,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS n_blank,
    count(*) FILTER ((cell LIKE ' %' OR cell LIKE '% ') AND NOT regexp_full_match(cell, ' *')) AS n_padded
FROM cells
GROUP BY ALL
