-- Labelled profile rows, then every score-list entry with its profile rows (null matches null).
SELECT 'labelled' AS source, CAST(NULL AS BIGINT) AS list_seq, row_seq AS profile_seq, "user",
       user_name, user_profile, user_register_type, user_register_app, user_least_login_app,
       user_freq_ip, user_fans_num, user_follow_num, user_post_num, user_post_like_num,
       user_register_time, user_least_login_time, user_status
FROM account_profiles WHERE user_status IS NOT NULL
UNION ALL
SELECT 'listed', s.row_seq, p.row_seq, s."user",
       p.user_name, p.user_profile, p.user_register_type, p.user_register_app, p.user_least_login_app,
       p.user_freq_ip, p.user_fans_num, p.user_follow_num, p.user_post_num, p.user_post_like_num,
       p.user_register_time, p.user_least_login_time, p.user_status
FROM score_list s LEFT JOIN account_profiles p ON s."user" IS NOT DISTINCT FROM p."user"
