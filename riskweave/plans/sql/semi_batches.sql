-- Extra pseudo-labelled rows in order, cut into five slices for folds 1..5.
WITH o AS (SELECT *, row_number() OVER (ORDER BY row_seq) - 1 AS i, count(*) OVER () AS n FROM extra_labels)
SELECT row_seq, "user", user_status,
       CAST((SELECT min(s) FROM range(5) t(s) WHERE i < floor((s + 1) * n / 5)) + 1 AS INTEGER) AS fold
FROM o
