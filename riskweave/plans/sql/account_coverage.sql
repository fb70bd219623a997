-- Per account: request lines, profile rows, labelled rows, listed, first extra label.
WITH k AS (
  SELECT request_user AS "user" FROM account_requests WHERE request_user IS NOT NULL
  UNION SELECT "user" FROM account_profiles WHERE "user" IS NOT NULL
  UNION SELECT "user" FROM score_list WHERE "user" IS NOT NULL
  UNION SELECT "user" FROM extra_labels WHERE "user" IS NOT NULL),
r AS (SELECT request_user AS "user", count(*) AS n FROM account_requests GROUP BY 1),
p AS (SELECT "user", count(*) AS n, count(user_status) AS l FROM account_profiles GROUP BY 1),
e AS (SELECT "user", first(user_status ORDER BY row_seq) AS l FROM extra_labels GROUP BY 1)
SELECT k."user", coalesce(r.n, 0) AS requests, coalesce(p.n, 0) AS profile_rows, coalesce(p.l, 0) AS labelled_rows,
       k."user" IN (SELECT "user" FROM score_list WHERE "user" IS NOT NULL) AS listed, e.l AS extra_label
FROM k LEFT JOIN r ON r."user" = k."user" LEFT JOIN p ON p."user" = k."user" LEFT JOIN e ON e."user" = k."user"
