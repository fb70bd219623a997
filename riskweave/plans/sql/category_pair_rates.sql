-- Positive rate of every two category values that at least 1% of the labelled population rows hold together.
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
  SELECT row_number() OVER () AS id, pop.*, string_split(coalesce(user_freq_ip, 'nan'), '.') AS _s, attrs.device_type, attrs.channel,
         attrs.app_version
  FROM pop LEFT JOIN attrs ON attrs.request_user = pop."user"),
long AS (
  SELECT id, user_status,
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
total AS (SELECT count(*) AS n, avg(user_status) AS base FROM pop WHERE user_status IS NOT NULL)
SELECT a.column_name AS column_a, a.value_text AS value_a, b.column_name AS column_b, b.value_text AS value_b,
       count(*) AS rows, CAST(sum(a.user_status) AS BIGINT) AS positives, avg(a.user_status) AS rate,
       avg(a.user_status) / nullif(any_value(base), 0) AS lift
FROM t a JOIN t b ON a.id = b.id AND a.column_name < b.column_name, total
GROUP BY 1, 2, 3, 4 HAVING 100 * count(*) >= any_value(n)
