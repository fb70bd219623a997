-- One-row summary of the extra pseudo-labels against the profiles.
WITH pu AS (SELECT "user", bool_or(user_status IS NOT NULL) AS labelled, bool_or(user_status = 1) AS has_pos,
                   bool_or(user_status = 0) AS has_neg
            FROM account_profiles WHERE "user" IS NOT NULL GROUP BY 1)
SELECT count(*) AS rows, count(*) FILTER (WHERE e.user_status = 1) AS positives,
       count(*) FILTER (WHERE pu.labelled IS NULL) AS no_profile,
       count(*) FILTER (WHERE coalesce(pu.labelled, false)) AS already_labelled,
       count(*) FILTER (WHERE (e.user_status = 1 AND coalesce(pu.has_neg, false))
                           OR (e.user_status = 0 AND coalesce(pu.has_pos, false))) AS disagreeing
FROM extra_labels e LEFT JOIN pu ON pu."user" = e."user"
