-- Profile versions per account: a new version at each row differing from the previous row.
WITH r AS (
  SELECT *, lag(struct_pack(user_name, user_profile, user_register_type, user_register_app, user_least_login_app,
                            user_freq_ip, user_fans_num, user_follow_num, user_post_num, user_post_like_num,
                            user_register_time, user_least_login_time, user_status))
              OVER (PARTITION BY "user" ORDER BY row_seq) AS prev,
         row_number() OVER (PARTITION BY "user" ORDER BY row_seq) AS rn
  FROM account_profiles WHERE "user" IS NOT NULL),
s AS (SELECT * FROM r WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(user_name, user_profile, user_register_type,
        user_register_app, user_least_login_app, user_freq_ip, user_fans_num, user_follow_num, user_post_num,
        user_post_like_num, user_register_time, user_least_login_time, user_status))
SELECT "user", CAST(row_number() OVER w AS INTEGER) AS version, row_seq AS from_seq,
       lead(row_seq) OVER w AS to_seq, lead(row_seq) OVER w IS NULL AS is_current,
       user_name, user_profile, user_register_type, user_register_app, user_least_login_app, user_freq_ip,
       user_fans_num, user_follow_num, user_post_num, user_post_like_num, user_register_time,
       user_least_login_time, user_status
FROM s WINDOW w AS (PARTITION BY "user" ORDER BY row_seq)
