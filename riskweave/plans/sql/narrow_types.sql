-- Range and narrowest lossless integer type of each integer profile column.
WITH l AS (
  SELECT 'row_seq' AS column_name, min(row_seq) AS min_value, max(row_seq) AS max_value FROM account_profiles
  UNION ALL SELECT 'batch', min(batch), max(batch) FROM account_profiles
  UNION ALL SELECT 'user', min("user"), max("user") FROM account_profiles
  UNION ALL SELECT 'user_register_type', min(user_register_type), max(user_register_type) FROM account_profiles
  UNION ALL SELECT 'user_register_app', min(user_register_app), max(user_register_app) FROM account_profiles
  UNION ALL SELECT 'user_least_login_app', min(user_least_login_app), max(user_least_login_app) FROM account_profiles
  UNION ALL SELECT 'user_fans_num', min(user_fans_num), max(user_fans_num) FROM account_profiles
  UNION ALL SELECT 'user_follow_num', min(user_follow_num), max(user_follow_num) FROM account_profiles
  UNION ALL SELECT 'user_post_num', min(user_post_num), max(user_post_num) FROM account_profiles
  UNION ALL SELECT 'user_post_like_num', min(user_post_like_num), max(user_post_like_num) FROM account_profiles
  UNION ALL SELECT 'user_register_time', min(user_register_time), max(user_register_time) FROM account_profiles
  UNION ALL SELECT 'user_least_login_time', min(user_least_login_time), max(user_least_login_time) FROM account_profiles
  UNION ALL SELECT 'user_status', min(user_status), max(user_status) FROM account_profiles)
SELECT column_name, CAST(min_value AS BIGINT) AS min_value, CAST(max_value AS BIGINT) AS max_value,
  CASE WHEN min_value IS NULL OR (min_value >= -128 AND max_value <= 127) THEN 'tinyint'
       WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
       WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
       ELSE 'bigint' END AS narrow_type
FROM l
