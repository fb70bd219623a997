-- Keyed lines with position (null times last), next time and gap.
WITH o AS (
  SELECT row_seq, request_user, request_time,
         CAST(row_number() OVER w AS INTEGER) AS pos,
         lead(request_time) OVER w AS next_time
  FROM account_requests WHERE request_user IS NOT NULL
  WINDOW w AS (PARTITION BY request_user ORDER BY request_time NULLS LAST, row_seq))
SELECT row_seq, request_user, request_time, pos, next_time,
       CASE WHEN request_time IS NULL THEN NULL ELSE coalesce(next_time - request_time, 0) END AS gap
FROM o
