-- Every request line with an account key, all columns unchanged.
SELECT row_seq, batch, request_user, request_target, request_time, request_device_type,
       request_app_channel, request_app_version, request_ip
FROM account_requests WHERE request_user IS NOT NULL
