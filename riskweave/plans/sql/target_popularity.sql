-- Per target: lines, distinct accounts, first and last request time.
SELECT request_target, count(*) AS lines, count(DISTINCT request_user) AS accounts,
       min(request_time) AS first_time, max(request_time) AS last_time
FROM account_requests WHERE request_target IS NOT NULL GROUP BY 1
