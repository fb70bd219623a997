-- Registration hours and methods with at least five accounts.
SELECT CAST(floor(user_register_time / 3600) * 3600 AS BIGINT) AS hour_start, user_register_type,
       count(DISTINCT "user") AS accounts, count(DISTINCT CASE WHEN user_status = 1 THEN "user" END) AS risky
FROM account_profiles
WHERE "user" IS NOT NULL AND user_register_time IS NOT NULL AND user_register_type IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT "user") >= 5
