-- Row and column counts of the inputs and the population stages.
WITH pop AS (
  SELECT user_status FROM account_profiles WHERE user_status IS NOT NULL
  UNION ALL
  SELECT p.user_status
  FROM score_list s LEFT JOIN account_profiles p ON s."user" IS NOT DISTINCT FROM p."user")
SELECT 'account_requests' AS stage, (SELECT count(*) FROM account_requests) AS n_rows, 9 AS n_columns
UNION ALL SELECT 'account_profiles', (SELECT count(*) FROM account_profiles), 16
UNION ALL SELECT 'score_list', (SELECT count(*) FROM score_list), 2
UNION ALL SELECT 'population', (SELECT count(*) FROM pop), 17
UNION ALL SELECT 'training_rows', (SELECT count(*) FROM pop WHERE user_status IS NOT NULL), 17
UNION ALL SELECT 'scoring_rows', (SELECT count(*) FROM pop WHERE user_status IS NULL), 17
