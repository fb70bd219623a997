-- Every score-list entry with each of its profile rows; unknown accounts kept.
SELECT s.row_seq AS list_seq, p.row_seq AS profile_seq, s."user", p.user_status
FROM score_list s LEFT JOIN account_profiles p ON s."user" IS NOT DISTINCT FROM p."user"
