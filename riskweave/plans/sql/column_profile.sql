-- Per profile column: distinct values, % missing, % in the commonest value (null counts), type, rank.
WITH l AS (
  SELECT c.feature, c.value FROM account_profiles, LATERAL (SELECT unnest([
    {'feature': 'row_seq', 'value': CAST(row_seq AS VARCHAR)},
    {'feature': 'batch', 'value': CAST(batch AS VARCHAR)},
    {'feature': 'user', 'value': CAST(account_profiles."user" AS VARCHAR)},
    {'feature': 'user_name', 'value': user_name},
    {'feature': 'user_profile', 'value': user_profile},
    {'feature': 'user_register_type', 'value': CAST(user_register_type AS VARCHAR)},
    {'feature': 'user_register_app', 'value': CAST(user_register_app AS VARCHAR)},
    {'feature': 'user_least_login_app', 'value': CAST(user_least_login_app AS VARCHAR)},
    {'feature': 'user_freq_ip', 'value': user_freq_ip},
    {'feature': 'user_fans_num', 'value': CAST(user_fans_num AS VARCHAR)},
    {'feature': 'user_follow_num', 'value': CAST(user_follow_num AS VARCHAR)},
    {'feature': 'user_post_num', 'value': CAST(user_post_num AS VARCHAR)},
    {'feature': 'user_post_like_num', 'value': CAST(user_post_like_num AS VARCHAR)},
    {'feature': 'user_register_time', 'value': CAST(user_register_time AS VARCHAR)},
    {'feature': 'user_least_login_time', 'value': CAST(user_least_login_time AS VARCHAR)},
    {'feature': 'user_status', 'value': CAST(user_status AS VARCHAR)}], recursive := true)) c),
n AS (SELECT feature, value, count(*) AS n FROM l GROUP BY 1, 2),
f AS (SELECT feature, count(value) AS unique_values, sum(n) AS rows,
             coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS nulls, max(n) AS biggest FROM n GROUP BY 1),
t AS (SELECT * FROM (VALUES ('row_seq', 'bigint'), ('batch', 'int'), ('user', 'bigint'), ('user_name', 'string'),
        ('user_profile', 'string'), ('user_register_type', 'int'), ('user_register_app', 'int'),
        ('user_least_login_app', 'int'), ('user_freq_ip', 'string'), ('user_fans_num', 'bigint'),
        ('user_follow_num', 'bigint'), ('user_post_num', 'bigint'), ('user_post_like_num', 'bigint'),
        ('user_register_time', 'bigint'), ('user_least_login_time', 'bigint'), ('user_status', 'int'))
      AS t(feature, data_type))
SELECT f.feature, f.unique_values, 100.0 * nulls / rows AS pct_missing, 100.0 * biggest / rows AS pct_biggest_category,
       t.data_type, CAST(row_number() OVER (ORDER BY 100.0 * nulls / rows DESC, f.feature) AS INTEGER) AS rank
FROM f JOIN t ON t.feature = f.feature
