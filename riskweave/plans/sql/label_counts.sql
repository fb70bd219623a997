-- Positive, negative and unlabelled population rows, and listed rows with a label.
WITH pop AS (
  SELECT 'labelled' AS source, user_status FROM account_profiles WHERE user_status IS NOT NULL
  UNION ALL
  SELECT 'listed', p.user_status
  FROM score_list s LEFT JOIN account_profiles p ON s."user" IS NOT DISTINCT FROM p."user")
SELECT count(*) FILTER (WHERE user_status = 1) AS positive,
       count(*) FILTER (WHERE user_status = 0) AS negative,
       count(*) FILTER (WHERE user_status IS NULL) AS unlabelled,
       count(*) FILTER (WHERE source = 'listed' AND user_status IS NOT NULL) AS listed_labelled
FROM pop
