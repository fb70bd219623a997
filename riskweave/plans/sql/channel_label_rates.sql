-- Positive rate of labelled profile rows per first install channel of the account.
WITH a AS (SELECT request_user, first(request_app_channel ORDER BY row_seq) AS channel
           FROM account_requests WHERE request_user IS NOT NULL GROUP BY 1)
SELECT a.channel, count(*) AS rows, count(*) FILTER (WHERE p.user_status = 1) AS positives,
       count(*) FILTER (WHERE p.user_status = 1) / count(*) AS rate
FROM account_profiles p LEFT JOIN a ON a.request_user = p."user"
WHERE p."user" IS NOT NULL AND p.user_status IS NOT NULL
GROUP BY 1
