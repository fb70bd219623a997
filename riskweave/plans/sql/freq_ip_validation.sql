-- Frequent-IP texts checked as dotted IPv4 addresses.
WITH p AS (SELECT row_seq, "user", user_freq_ip, string_split(user_freq_ip, '.') AS s
           FROM account_profiles WHERE user_freq_ip IS NOT NULL),
r AS (SELECT *, CASE
        WHEN regexp_matches(user_freq_ip, '^\s|\s$') THEN 'space'
        WHEN len(s) <> 4 THEN 'parts'
        WHEN len(list_filter(s, lambda x: NOT regexp_full_match(x, '[0-9]{1,3}'))) > 0 THEN 'digits'
        WHEN len(list_filter(s, lambda x: TRY_CAST(x AS INTEGER) > 255)) > 0 THEN 'range'
      END AS reason FROM p)
SELECT row_seq, "user", user_freq_ip, reason IS NULL AS valid, reason,
       reason IS NULL AND len(list_filter(s, lambda x: TRY_CAST(x AS INTEGER) <> 0)) = 0 AS is_zero
FROM r
