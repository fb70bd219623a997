-- Per measure and daily file: rows, nulls, mean, sample std, min, max.
WITH l AS (
  SELECT batch, 'user_fans_num' AS measure, user_fans_num AS v FROM account_profiles
  UNION ALL SELECT batch, 'user_follow_num', user_follow_num FROM account_profiles
  UNION ALL SELECT batch, 'user_post_num', user_post_num FROM account_profiles
  UNION ALL SELECT batch, 'user_post_like_num', user_post_like_num FROM account_profiles
  UNION ALL SELECT batch, 'user_register_time', user_register_time FROM account_profiles
  UNION ALL SELECT batch, 'user_least_login_time', user_least_login_time FROM account_profiles)
SELECT measure, batch, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, max(v) AS max
FROM l GROUP BY 1, 2
