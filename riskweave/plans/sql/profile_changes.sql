-- Accounts whose last file-1 row and last file-2 row differ; changed columns in table order.
WITH a AS (SELECT * FROM account_profiles WHERE "user" IS NOT NULL AND batch = 1
           QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY row_seq DESC) = 1),
b AS (SELECT * FROM account_profiles WHERE "user" IS NOT NULL AND batch = 2
      QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY row_seq DESC) = 1),
d AS (SELECT a."user", list_filter([
        CASE WHEN a.user_name IS DISTINCT FROM b.user_name THEN 'user_name' END,
        CASE WHEN a.user_profile IS DISTINCT FROM b.user_profile THEN 'user_profile' END,
        CASE WHEN a.user_register_type IS DISTINCT FROM b.user_register_type THEN 'user_register_type' END,
        CASE WHEN a.user_register_app IS DISTINCT FROM b.user_register_app THEN 'user_register_app' END,
        CASE WHEN a.user_least_login_app IS DISTINCT FROM b.user_least_login_app THEN 'user_least_login_app' END,
        CASE WHEN a.user_freq_ip IS DISTINCT FROM b.user_freq_ip THEN 'user_freq_ip' END,
        CASE WHEN a.user_fans_num IS DISTINCT FROM b.user_fans_num THEN 'user_fans_num' END,
        CASE WHEN a.user_follow_num IS DISTINCT FROM b.user_follow_num THEN 'user_follow_num' END,
        CASE WHEN a.user_post_num IS DISTINCT FROM b.user_post_num THEN 'user_post_num' END,
        CASE WHEN a.user_post_like_num IS DISTINCT FROM b.user_post_like_num THEN 'user_post_like_num' END,
        CASE WHEN a.user_register_time IS DISTINCT FROM b.user_register_time THEN 'user_register_time' END,
        CASE WHEN a.user_least_login_time IS DISTINCT FROM b.user_least_login_time THEN 'user_least_login_time' END,
        CASE WHEN a.user_status IS DISTINCT FROM b.user_status THEN 'user_status' END], lambda x: x IS NOT NULL) AS changed,
        a.user_status IS DISTINCT FROM b.user_status AS label_changed
      FROM a JOIN b ON a."user" = b."user")
SELECT * FROM d WHERE len(changed) > 0
