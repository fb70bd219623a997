-- One-row summary of the score list against the profiles.
WITH pu AS (SELECT "user", bool_or(user_status IS NOT NULL) AS labelled FROM account_profiles GROUP BY 1),
j AS (SELECT s."user", pu.labelled FROM score_list s LEFT JOIN pu ON s."user" IS NOT DISTINCT FROM pu."user")
SELECT count(*) AS entries,
       count(DISTINCT "user") + max(CASE WHEN "user" IS NULL THEN 1 ELSE 0 END) AS distinct_users,
       count(*) - count(DISTINCT "user") - max(CASE WHEN "user" IS NULL THEN 1 ELSE 0 END) AS repeated_entries,
       count(*) FILTER (WHERE labelled IS NULL) AS no_profile,
       count(*) FILTER (WHERE coalesce(labelled, false)) AS labelled
FROM j
