-- Each labelled population account with fold 1..10 from a hash of seed and key.
WITH pop AS (
  SELECT "user", user_status FROM account_profiles WHERE user_status IS NOT NULL
  UNION ALL
  SELECT s."user", p.user_status FROM score_list s LEFT JOIN account_profiles p
    ON s."user" IS NOT DISTINCT FROM p."user"),
k AS (SELECT DISTINCT "user" FROM pop WHERE user_status IS NOT NULL)
SELECT "user", CAST(('0x' || substr(md5('546789:' || coalesce(CAST("user" AS VARCHAR), 'null')), 1, 8))::BIGINT % 10 + 1
                    AS INTEGER) AS fold
FROM k
