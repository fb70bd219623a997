-- Every profile row, all columns unchanged, null users and repeats kept.
SELECT row_seq, batch, "user", user_name, user_profile, user_register_type, user_register_app,
       user_least_login_app, user_freq_ip, user_fans_num, user_follow_num, user_post_num,
       user_post_like_num, user_register_time, user_least_login_time, user_status
FROM account_profiles
