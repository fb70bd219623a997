-- Ordered pairs of kept target tokens within five positions in each account's time order.
WITH t AS (SELECT request_user, row_seq, request_time, coalesce(CAST(request_target AS VARCHAR), 'nan') AS token
           FROM account_requests WHERE request_user IS NOT NULL),
v AS (SELECT token FROM t GROUP BY 1 HAVING count(*) >= 5),
k AS (SELECT request_user, token,
             row_number() OVER (PARTITION BY request_user ORDER BY request_time NULLS LAST, row_seq) AS pos
      FROM t WHERE token IN (SELECT token FROM v))
SELECT a.token AS target, b.token AS context, count(*) AS pairs
FROM k a JOIN k b ON a.request_user = b.request_user AND a.pos <> b.pos AND abs(a.pos - b.pos) <= 5
GROUP BY 1, 2
