-- Per account: first device type and channel, last app version, in file order.
SELECT request_user AS "user",
       first(request_device_type ORDER BY row_seq) AS device_type,
       first(request_app_channel ORDER BY row_seq) AS channel,
       last(request_app_version ORDER BY row_seq) AS app_version
FROM account_requests WHERE request_user IS NOT NULL
GROUP BY request_user
