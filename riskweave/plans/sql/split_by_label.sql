-- Population rows tagged train (label known) or score.
WITH pop AS (
  SELECT 'labelled' AS source, CAST(NULL AS BIGINT) AS list_seq, row_seq AS profile_seq, "user", user_status
  FROM account_profiles WHERE user_status IS NOT NULL
  UNION ALL
  SELECT 'listed', s.row_seq, p.row_seq, s."user", p.user_status
  FROM score_list s LEFT JOIN account_profiles p ON s."user" IS NOT DISTINCT FROM p."user")
SELECT source, list_seq, profile_seq, "user", user_status,
       CASE WHEN user_status IS NOT NULL THEN 'train' ELSE 'score' END AS part
FROM pop
