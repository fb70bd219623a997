-- Request addresses used by at least 5 accounts, with labelled and risky accounts.
WITH f AS (SELECT "user", bool_or(user_status IS NOT NULL) AS labelled, bool_or(user_status = 1) AS risky
           FROM account_profiles WHERE "user" IS NOT NULL GROUP BY 1),
u AS (SELECT request_ip, request_user, count(*) AS n FROM account_requests
      WHERE request_user IS NOT NULL AND request_ip IS NOT NULL GROUP BY 1, 2)
SELECT request_ip, count(*) AS accounts, CAST(sum(n) AS BIGINT) AS lines,
       count(*) FILTER (WHERE coalesce(f.labelled, false)) AS labelled_accounts,
       count(*) FILTER (WHERE coalesce(f.risky, false)) AS risky_accounts
FROM u LEFT JOIN f ON f."user" = u.request_user
GROUP BY 1 HAVING count(*) >= 5
