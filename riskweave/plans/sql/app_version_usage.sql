-- Lines and distinct accounts per daily file and app version.
SELECT batch, request_app_version, count(*) AS lines, count(DISTINCT request_user) AS accounts
FROM account_requests GROUP BY 1, 2
