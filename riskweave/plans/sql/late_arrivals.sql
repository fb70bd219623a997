-- Lines per daily file and UTC day of the request time.
SELECT batch, CAST(to_timestamp(request_time) AT TIME ZONE 'UTC' AS DATE) AS event_day, count(*) AS lines
FROM account_requests GROUP BY 1, 2
