-- Precision, recall and F1 of the stand-in score f / (f + g) at cuts k / 20.
WITH r AS (SELECT user_status AS y,
                  coalesce(CASE WHEN user_follow_num + user_fans_num <> 0
                                THEN user_follow_num::DOUBLE / (user_follow_num + user_fans_num) END, 0.0) AS s
           FROM account_profiles WHERE user_status IS NOT NULL),
c AS (SELECT k / 20.0 AS cut, count(*) FILTER (WHERE s >= k / 20.0 AND y = 1) AS tp,
             count(*) FILTER (WHERE s >= k / 20.0 AND y = 0) AS fp,
             count(*) FILTER (WHERE s < k / 20.0 AND y = 1) AS fn
      FROM r, range(1, 20) t(k) GROUP BY k)
SELECT cut, tp, fp, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM c
