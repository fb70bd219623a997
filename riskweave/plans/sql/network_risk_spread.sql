-- Ten rounds of averaging risk over shared networks; accounts with a known risk keep it.
WITH RECURSIVE edges AS (
  SELECT DISTINCT request_user, array_to_string(string_split(request_ip, '.')[1:3], '.') AS network
  FROM account_requests WHERE request_user IS NOT NULL AND request_ip IS NOT NULL),
known AS (SELECT "user" AS request_user, avg(user_status) AS known FROM account_profiles WHERE user_status IS NOT NULL GROUP BY 1),
linked AS (SELECT request_user, known, count(*) AS networks FROM edges LEFT JOIN known USING (request_user) GROUP BY ALL),
r AS (
  SELECT 0 AS round, request_user, coalesce(known, (SELECT avg(known) FROM linked)) AS risk FROM linked
  UNION ALL
  SELECT round + 1, request_user, coalesce(any_value(known), avg(shared))
  FROM (SELECT r.round, request_user, known, avg(risk) OVER (PARTITION BY network) AS shared
        FROM edges JOIN r USING (request_user) JOIN linked USING (request_user) WHERE r.round < 10)
  GROUP BY round, request_user)
SELECT request_user, networks, risk FROM r JOIN linked USING (request_user) WHERE round = 10 AND known IS NULL
