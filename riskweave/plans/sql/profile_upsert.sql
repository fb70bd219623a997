-- Per account: its row with the highest row_seq, and how many rows it has.
SELECT "user", row_seq, batch, user_name, user_profile, user_register_type, user_register_app,
       user_least_login_app, user_freq_ip, user_fans_num, user_follow_num, user_post_num,
       user_post_like_num, user_register_time, user_least_login_time, user_status, rows_seen
FROM (SELECT *, count(*) OVER (PARTITION BY "user") AS rows_seen,
             row_number() OVER (PARTITION BY "user" ORDER BY row_seq DESC) AS rn
      FROM account_profiles WHERE "user" IS NOT NULL)
WHERE rn = 1
