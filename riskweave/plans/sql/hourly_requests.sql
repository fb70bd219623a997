-- Lines and distinct accounts per hour of request time.
SELECT CAST(floor(request_time / 3600) * 3600 AS BIGINT) AS hour_start, count(*) AS lines,
       count(DISTINCT request_user) AS accounts
FROM account_requests GROUP BY 1
