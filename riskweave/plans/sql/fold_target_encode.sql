-- Smoothed positive rates of each labelled population row's categories over the rows of the other folds.
WITH pop AS (
  SELECT 'labelled' AS source, NULL::BIGINT AS list_seq, row_seq AS profile_seq, "user", user_name, user_profile, user_register_type, user_register_app, user_least_login_app,
         user_freq_ip, user_fans_num, user_follow_num, user_post_num, user_post_like_num, user_status
  FROM account_profiles WHERE user_status IS NOT NULL
  UNION ALL
  SELECT 'listed', s.row_seq, p.row_seq, s."user", p.user_name, p.user_profile, p.user_register_type, p.user_register_app, p.user_least_login_app,
         p.user_freq_ip, p.user_fans_num, p.user_follow_num, p.user_post_num, p.user_post_like_num, p.user_status
  FROM score_list s LEFT JOIN account_profiles p ON s."user" IS NOT DISTINCT FROM p."user"),
attrs AS (
  SELECT request_user, first(request_device_type ORDER BY row_seq) AS device_type,
         first(request_app_channel ORDER BY row_seq) AS channel,
         last(request_app_version ORDER BY row_seq) AS app_version
  FROM account_requests WHERE request_user IS NOT NULL GROUP BY 1),
cat AS (
  SELECT pop.*, string_split(coalesce(user_freq_ip, 'nan'), '.') AS _s, attrs.device_type, attrs.channel,
         attrs.app_version
  FROM pop LEFT JOIN attrs ON attrs.request_user = pop."user"),
long AS (
  SELECT source, list_seq, profile_seq, coalesce((("user" % 10) + 10) % 10 + 1, 1) AS fold, user_status,
         c.column_name, coalesce(c.value, 'nan') AS value_text
  FROM cat, LATERAL (SELECT unnest([
      {'column_name': 'user_name', 'value': user_name},
      {'column_name': 'user_profile', 'value': user_profile},
      {'column_name': 'user_register_type', 'value': CAST(user_register_type AS VARCHAR)},
      {'column_name': 'user_register_app', 'value': CAST(user_register_app AS VARCHAR)},
      {'column_name': 'user_least_login_app', 'value': CAST(user_least_login_app AS VARCHAR)},
      {'column_name': 'user_freq_ip', 'value': user_freq_ip},
      {'column_name': 'user_freq_ip_1', 'value': array_to_string(_s[1:1], '.')},
      {'column_name': 'user_freq_ip_2', 'value': array_to_string(_s[1:2], '.')},
      {'column_name': 'user_freq_ip_3', 'value': array_to_string(_s[1:3], '.')},
      {'column_name': 'device_type', 'value': device_type},
      {'column_name': 'channel', 'value': channel},
      {'column_name': 'app_version', 'value': app_version}], recursive := true)) c)
, t AS (SELECT * FROM long WHERE user_status IS NOT NULL),
folds AS (SELECT fold, count(*) AS n, sum(user_status) AS p FROM t WHERE column_name = 'channel' GROUP BY 1),
priors AS (
  SELECT f.fold, (SELECT sum(p) / nullif(sum(n), 0) FROM folds o WHERE o.fold <> f.fold) AS prior FROM folds f),
rated AS (
  SELECT t.*, sum(user_status) OVER v - sum(user_status) OVER own AS p, count(*) OVER v - count(*) OVER own AS n
  FROM t WINDOW v AS (PARTITION BY column_name, value_text), own AS (PARTITION BY column_name, value_text, fold))
SELECT source, list_seq, profile_seq, CAST(fold AS INTEGER) AS fold,
       max((p + 10 * prior) / (n + 10)) FILTER (column_name = 'user_name') AS user_name_te,
       max((p + 10 * prior) / (n + 10)) FILTER (column_name = 'user_profile') AS user_profile_te,
       max((p + 10 * prior) / (n + 10)) FILTER (column_name = 'user_register_type') AS user_register_type_te,
       max((p + 10 * prior) / (n + 10)) FILTER (column_name = 'user_register_app') AS user_register_app_te,
       max((p + 10 * prior) / (n + 10)) FILTER (column_name = 'user_least_login_app') AS user_least_login_app_te,
       max((p + 10 * prior) / (n + 10)) FILTER (column_name = 'user_freq_ip') AS user_freq_ip_te,
       max((p + 10 * prior) / (n + 10)) FILTER (column_name = 'user_freq_ip_1') AS user_freq_ip_1_te,
       max((p + 10 * prior) / (n + 10)) FILTER (column_name = 'user_freq_ip_2') AS user_freq_ip_2_te,
       max((p + 10 * prior) / (n + 10)) FILTER (column_name = 'user_freq_ip_3') AS user_freq_ip_3_te,
       max((p + 10 * prior) / (n + 10)) FILTER (column_name = 'device_type') AS device_type_te,
       max((p + 10 * prior) / (n + 10)) FILTER (column_name = 'channel') AS channel_te,
       max((p + 10 * prior) / (n + 10)) FILTER (column_name = 'app_version') AS app_version_te
FROM rated JOIN priors USING (fold) GROUP BY ALL
