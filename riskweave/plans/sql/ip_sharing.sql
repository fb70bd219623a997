-- Frequent-IP texts held by at least two accounts.
SELECT user_freq_ip, count(DISTINCT "user") AS accounts, count(*) AS rows,
       count(*) FILTER (WHERE user_status = 1) AS positives, count(*) FILTER (WHERE user_status = 0) AS negatives
FROM account_profiles WHERE user_freq_ip IS NOT NULL GROUP BY 1
HAVING count(DISTINCT "user") >= 2
