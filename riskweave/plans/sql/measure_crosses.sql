-- Products and damped ratios of every ordered pair of count measures.
SELECT row_seq,
  user_fans_num::DOUBLE * user_follow_num AS user_fans_num_user_follow_num_mul,
  user_fans_num::DOUBLE / nullif(user_follow_num::DOUBLE + 0.001, 0) AS user_fans_num_user_follow_num_div,
  user_fans_num::DOUBLE * user_post_num AS user_fans_num_user_post_num_mul,
  user_fans_num::DOUBLE / nullif(user_post_num::DOUBLE + 0.001, 0) AS user_fans_num_user_post_num_div,
  user_fans_num::DOUBLE * user_post_like_num AS user_fans_num_user_post_like_num_mul,
  user_fans_num::DOUBLE / nullif(user_post_like_num::DOUBLE + 0.001, 0) AS user_fans_num_user_post_like_num_div,
  user_follow_num::DOUBLE * user_fans_num AS user_follow_num_user_fans_num_mul,
  user_follow_num::DOUBLE / nullif(user_fans_num::DOUBLE + 0.001, 0) AS user_follow_num_user_fans_num_div,
  user_follow_num::DOUBLE * user_post_num AS user_follow_num_user_post_num_mul,
  user_follow_num::DOUBLE / nullif(user_post_num::DOUBLE + 0.001, 0) AS user_follow_num_user_post_num_div,
  user_follow_num::DOUBLE * user_post_like_num AS user_follow_num_user_post_like_num_mul,
  user_follow_num::DOUBLE / nullif(user_post_like_num::DOUBLE + 0.001, 0) AS user_follow_num_user_post_like_num_div,
  user_post_num::DOUBLE * user_fans_num AS user_post_num_user_fans_num_mul,
  user_post_num::DOUBLE / nullif(user_fans_num::DOUBLE + 0.001, 0) AS user_post_num_user_fans_num_div,
  user_post_num::DOUBLE * user_follow_num AS user_post_num_user_follow_num_mul,
  user_post_num::DOUBLE / nullif(user_follow_num::DOUBLE + 0.001, 0) AS user_post_num_user_follow_num_div,
  user_post_num::DOUBLE * user_post_like_num AS user_post_num_user_post_like_num_mul,
  user_post_num::DOUBLE / nullif(user_post_like_num::DOUBLE + 0.001, 0) AS user_post_num_user_post_like_num_div,
  user_post_like_num::DOUBLE * user_fans_num AS user_post_like_num_user_fans_num_mul,
  user_post_like_num::DOUBLE / nullif(user_fans_num::DOUBLE + 0.001, 0) AS user_post_like_num_user_fans_num_div,
  user_post_like_num::DOUBLE * user_follow_num AS user_post_like_num_user_follow_num_mul,
  user_post_like_num::DOUBLE / nullif(user_follow_num::DOUBLE + 0.001, 0) AS user_post_like_num_user_follow_num_div,
  user_post_like_num::DOUBLE * user_post_num AS user_post_like_num_user_post_num_mul,
  user_post_like_num::DOUBLE / nullif(user_post_num::DOUBLE + 0.001, 0) AS user_post_like_num_user_post_num_div
FROM account_profiles
