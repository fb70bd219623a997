-- Accounts with two or more distinct device types.
SELECT request_user, count(DISTINCT request_device_type) AS device_types, count(*) AS lines
FROM account_requests WHERE request_user IS NOT NULL GROUP BY 1
HAVING count(DISTINCT request_device_type) >= 2
