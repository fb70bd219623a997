-- The 100 accounts with the most lines and their share of all lines.
WITH c AS (SELECT request_user, count(*) AS lines FROM account_requests
           WHERE request_user IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, request_user) AS INTEGER) AS rank, request_user, lines,
       lines / (SELECT count(*) FROM account_requests) AS share
FROM c ORDER BY lines DESC, request_user LIMIT 100
