-- Per account: sum and population standard deviation of times and gaps.
WITH g AS (
  SELECT request_user, request_time,
         coalesce(lead(request_time) OVER (PARTITION BY request_user ORDER BY request_time, row_seq)
                  - request_time, 0) AS gap
  FROM account_requests WHERE request_user IS NOT NULL AND request_time IS NOT NULL)
SELECT request_user, CAST(sum(request_time) AS BIGINT) AS time_sum, stddev_pop(request_time) AS time_std,
       CAST(sum(gap) AS BIGINT) AS diff_time_sum, stddev_pop(gap) AS diff_time_std
FROM g GROUP BY request_user
