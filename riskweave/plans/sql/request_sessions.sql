-- Sessions of each account: lines with at most 60 seconds between them.
WITH t AS (SELECT *, lag(request_time) OVER w AS earlier FROM account_requests
           WHERE request_user IS NOT NULL AND request_time IS NOT NULL
           WINDOW w AS (PARTITION BY request_user ORDER BY request_time, row_seq)),
s AS (SELECT *, sum(CASE WHEN request_time - earlier <= 60 THEN 0 ELSE 1 END)
                OVER (PARTITION BY request_user ORDER BY request_time, row_seq) AS session FROM t)
SELECT request_user, CAST(session AS BIGINT) AS session, min(request_time) AS start_time, max(request_time) AS end_time,
       count(*) AS lines, count(DISTINCT request_target) AS targets, count(DISTINCT request_ip) AS ips
FROM s GROUP BY 1, 2
