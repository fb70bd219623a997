-- Pooled positive-class F1 of the stand-in score cut at 0.4.
WITH r AS (SELECT user_status AS y,
                  coalesce(user_follow_num::DOUBLE / (user_follow_num + user_fans_num + 1.0), 0.0) >= 0.4 AS p
           FROM account_profiles WHERE user_status IS NOT NULL AND "user" IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE p AND y = 1) AS tp, count(*) FILTER (WHERE p AND y = 0) AS fp,
             count(*) FILTER (WHERE NOT p AND y = 1) AS fn FROM r)
SELECT tp, fp, fn, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM c
