-- Mean, sum, sample std, min and max of each measure per category value text.
WITH pop AS (
  SELECT "user", user_name, user_profile, user_register_type, user_register_app, user_least_login_app,
         user_freq_ip, user_fans_num, user_follow_num, user_post_num, user_post_like_num, user_status
  FROM account_profiles WHERE user_status IS NOT NULL
  UNION ALL
  SELECT s."user", p.user_name, p.user_profile, p.user_register_type, p.user_register_app, p.user_least_login_app,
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
  SELECT c.column_name, c.value, coalesce(c.value, 'nan') AS value_text, user_status,
         user_fans_num, user_follow_num, user_post_num, user_post_like_num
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
, m AS (
  SELECT column_name, value_text, measure, v FROM long, LATERAL (SELECT unnest([
    {'measure': 'user_fans_num', 'v': user_fans_num::DOUBLE},
    {'measure': 'user_follow_num', 'v': user_follow_num::DOUBLE},
    {'measure': 'user_post_num', 'v': user_post_num::DOUBLE},
    {'measure': 'user_post_like_num', 'v': user_post_like_num::DOUBLE}], recursive := true)))
SELECT column_name, value_text AS value, measure, count(*) AS n_rows, avg(v) AS mean, coalesce(sum(v), 0) AS sum,
       stddev_samp(v) AS std, min(v) AS min, max(v) AS max
FROM m GROUP BY 1, 2, 3
