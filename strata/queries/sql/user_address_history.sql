WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY user_id, city, street, street_number, zipcode ORDER BY snapshot_date)
                AS run
    FROM silver_users
)
SELECT
    user_id, row_number() OVER in_order::INT AS version_no, city, street, street_number, zipcode, us_region,
    min(snapshot_date) AS valid_from, lead(min(snapshot_date)) OVER in_order AS valid_to, count(*) AS n_snapshots
FROM numbered
GROUP BY user_id, city, street, street_number, zipcode, us_region, run
WINDOW in_order AS (PARTITION BY user_id ORDER BY min(snapshot_date))
