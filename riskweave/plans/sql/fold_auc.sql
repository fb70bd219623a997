-- Exact ROC AUC per fold of the stand-in score f / (f + g + 1) against the label.
WITH r AS (SELECT CAST("user" % 10 + 1 AS INTEGER) AS fold, user_status AS y,
                  coalesce(user_follow_num::DOUBLE / (user_follow_num + user_fans_num + 1.0), 0.0) AS s
           FROM account_profiles WHERE user_status IS NOT NULL AND "user" IS NOT NULL),
p AS (SELECT fold, count(*) AS n_rows, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
      FROM r GROUP BY 1),
w AS (SELECT a.fold, sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS wins
      FROM r a JOIN r b ON a.fold = b.fold AND a.y = 1 AND b.y = 0 GROUP BY 1)
SELECT p.fold, p.n_rows, CASE WHEN pos > 0 AND neg > 0 THEN coalesce(w.wins, 0) / (pos * neg) END AS auc
FROM p LEFT JOIN w ON w.fold = p.fold
