-- First one, two and three dot parts of the frequent IP (nan when missing).
WITH p AS (SELECT row_seq, string_split(coalesce(user_freq_ip, 'nan'), '.') AS s FROM account_profiles)
SELECT row_seq, array_to_string(s[1:1], '.') AS user_freq_ip_1, array_to_string(s[1:2], '.') AS user_freq_ip_2,
       array_to_string(s[1:3], '.') AS user_freq_ip_3
FROM p
