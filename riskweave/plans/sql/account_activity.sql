-- Every profile row with its account's request statistics.
WITH g AS (
  SELECT request_user, request_time,
         CASE WHEN request_time IS NULL THEN NULL
              ELSE coalesce(lead(request_time) OVER (
                     PARTITION BY request_user ORDER BY request_time NULLS LAST, row_seq) - request_time, 0)
         END AS gap
  FROM account_requests WHERE request_user IS NOT NULL),
f AS (
  SELECT request_user, count(*) AS request_num,
         min(request_time) AS time_min, max(request_time) AS time_max,
         var_pop(request_time) AS time_var, max(request_time) - min(request_time) AS time_max_min,
         max(gap) AS diff_time_max, var_pop(gap) AS diff_time_var, avg(gap) AS diff_time_mean,
         min(gap) AS diff_time_min
  FROM g GROUP BY request_user)
SELECT p.row_seq AS profile_seq, p."user", f.request_num, f.time_min, f.time_max, f.time_var,
       f.time_max_min, f.diff_time_max, f.diff_time_var, f.diff_time_mean, f.diff_time_min
FROM account_profiles p LEFT JOIN f ON p."user" = f.request_user
