-- Positive rate of labelled rows per three-part IP prefix.
WITH p AS (SELECT array_to_string(string_split(coalesce(user_freq_ip, 'nan'), '.')[1:3], '.') AS user_freq_ip_3,
                  user_status FROM account_profiles WHERE user_status IS NOT NULL)
SELECT user_freq_ip_3, count(*) AS rows, count(*) FILTER (WHERE user_status = 1) AS positives,
       count(*) FILTER (WHERE user_status = 1) / count(*) AS rate
FROM p GROUP BY 1
