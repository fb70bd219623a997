-- Accounts with rows labelled both 1 and 0.
SELECT "user", count(*) AS n_rows, count(*) FILTER (WHERE user_status = 1) AS n_pos,
       count(*) FILTER (WHERE user_status = 0) AS n_neg
FROM account_profiles WHERE "user" IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE user_status = 1) > 0 AND count(*) FILTER (WHERE user_status = 0) > 0
