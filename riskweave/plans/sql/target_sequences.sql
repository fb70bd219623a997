-- Per account: targets as text tokens in time order (null times last, ties by position).
SELECT request_user,
       list(coalesce(CAST(request_target AS VARCHAR), 'nan') ORDER BY request_time NULLS LAST, row_seq) AS tokens,
       CAST(count(*) AS INTEGER) AS n_tokens
FROM account_requests WHERE request_user IS NOT NULL
GROUP BY request_user
