-- Account age (last login minus registration) crossed with the count measures.
WITH a AS (SELECT *, (user_least_login_time - user_register_time)::DOUBLE AS account_age FROM account_profiles)
SELECT row_seq, account_age,
  account_age * user_fans_num AS age_user_fans_num_mul,
  account_age / nullif(user_fans_num::DOUBLE + 0.001, 0) AS age_user_fans_num_div,
  user_fans_num::DOUBLE / nullif(account_age + 0.001, 0) AS user_fans_num_age_div,
  account_age * user_follow_num AS age_user_follow_num_mul,
  account_age / nullif(user_follow_num::DOUBLE + 0.001, 0) AS age_user_follow_num_div,
  user_follow_num::DOUBLE / nullif(account_age + 0.001, 0) AS user_follow_num_age_div,
  account_age * user_post_num AS age_user_post_num_mul,
  account_age / nullif(user_post_num::DOUBLE + 0.001, 0) AS age_user_post_num_div,
  user_post_num::DOUBLE / nullif(account_age + 0.001, 0) AS user_post_num_age_div,
  account_age * user_post_like_num AS age_user_post_like_num_mul,
  account_age / nullif(user_post_like_num::DOUBLE + 0.001, 0) AS age_user_post_like_num_div,
  user_post_like_num::DOUBLE / nullif(account_age + 0.001, 0) AS user_post_like_num_age_div
FROM a
