-- Groups of lines equal in every column but position and file.
SELECT min(row_seq) AS first_row_seq, count(*) AS copies, request_user, request_time
FROM account_requests
GROUP BY request_user, request_target, request_time, request_device_type, request_app_channel,
         request_app_version, request_ip
HAVING count(*) >= 2
