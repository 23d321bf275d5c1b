WITH RECURSIVE contacts AS (
    SELECT user_id, email AS contact FROM gold_dim_users WHERE email_is_valid
    UNION ALL
    SELECT user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM gold_dim_users
    WHERE length(contact) >= 7 AND trim(contact, '0') <> ''
), reached(user_id, other) AS (
    SELECT user_id, user_id FROM gold_dim_users
    UNION
    SELECT reached.user_id, far.user_id
    FROM reached JOIN contacts AS near ON near.user_id = other JOIN contacts AS far USING (contact)
)
SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY user_id
