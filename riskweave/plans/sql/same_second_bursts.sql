-- Accounts with some second holding two or more lines.
WITH s AS (SELECT request_user, request_time, count(*) AS n FROM account_requests
           WHERE request_user IS NOT NULL AND request_time IS NOT NULL GROUP BY 1, 2)
SELECT request_user, count(*) FILTER (WHERE n >= 2) AS busy_seconds, max(n) AS max_per_second,
       CAST(sum(n) AS BIGINT) AS lines
FROM s GROUP BY 1 HAVING max(n) >= 2
