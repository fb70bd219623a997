-- One label per listed account from its first entry and its first profile row.
WITH fp AS (SELECT * FROM account_profiles QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY row_seq) = 1),
e AS (SELECT s.row_seq, s."user",
             CAST(coalesce(CASE WHEN fp.user_follow_num + fp.user_fans_num <> 0
                                THEN fp.user_follow_num::DOUBLE / (fp.user_follow_num + fp.user_fans_num) END, 0.0)
                  >= 0.4 AS INTEGER) AS label
      FROM score_list s LEFT JOIN fp ON s."user" IS NOT DISTINCT FROM fp."user")
SELECT "user", label FROM e QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY row_seq) = 1
