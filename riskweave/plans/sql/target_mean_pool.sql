-- Per account: mean of the given vectors over its tokens that have one.
WITH t AS (SELECT request_user, coalesce(CAST(request_target AS VARCHAR), 'nan') AS token
           FROM account_requests WHERE request_user IS NOT NULL),
j AS (SELECT t.request_user, v.vector FROM t LEFT JOIN target_vectors v ON v.token = t.token),
e AS (SELECT request_user, i, v FROM j, LATERAL (SELECT unnest(range(1, 65)) AS i, vector[i] AS v)
      WHERE vector IS NOT NULL),
k AS (SELECT request_user, CAST(count(vector) AS INTEGER) AS n_known FROM j GROUP BY 1),
s AS (SELECT request_user, i, sum(v) AS s FROM e GROUP BY 1, 2)
SELECT k.request_user, k.n_known,
       CASE WHEN k.n_known = 0 THEN list_transform(range(64), lambda x: 0.0)
            ELSE (SELECT list(s.s / k.n_known ORDER BY s.i) FROM s WHERE s.request_user = k.request_user) END
         AS embedding
FROM k
