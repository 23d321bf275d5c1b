SELECT * EXCLUDE (snapshot_date) FROM stream_dim_users
