-- Requesting accounts with no profile row.
SELECT request_user, count(*) AS lines FROM account_requests r
WHERE request_user IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_profiles p WHERE p."user" = r.request_user)
GROUP BY 1
