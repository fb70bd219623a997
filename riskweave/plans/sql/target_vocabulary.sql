-- Target tokens (nan for a missing target) seen at least five times on keyed lines.
SELECT coalesce(CAST(request_target AS VARCHAR), 'nan') AS token, count(*) AS occurrences
FROM account_requests WHERE request_user IS NOT NULL GROUP BY 1 HAVING count(*) >= 5
