SELECT user_id, snapshot_date, full_name, email, email_is_valid, city, zipcode, us_region, latitude, longitude, phone
FROM silver_users
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY user_id)
