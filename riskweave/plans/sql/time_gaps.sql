-- Timed lines with their position in the account's time order and the gap to the next line.
SELECT row_seq, request_user, request_time,
       CAST(row_number() OVER (PARTITION BY request_user ORDER BY request_time, row_seq) AS INTEGER) AS seq,
       coalesce(lead(request_time) OVER (PARTITION BY request_user ORDER BY request_time, row_seq)
                - request_time, 0) AS gap
FROM account_requests
WHERE request_user IS NOT NULL AND request_time IS NOT NULL
