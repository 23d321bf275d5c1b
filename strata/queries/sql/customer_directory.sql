SELECT user_id, full_name, city, us_region, email_is_valid FROM gold_dim_users ORDER BY us_region, user_id
