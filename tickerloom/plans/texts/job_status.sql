WITH words AS (
    SELECT DISTINCT log_id, unnest(regexp_extract_all(message, '[^ \x09-\x0D,;]+')) AS ticker
    FROM app_logs
), lines AS (
    SELECT *, max(ts) FILTER (level = 'INFO') OVER (PARTITION BY action, company_id) AS last_success
    FROM app_logs LEFT JOIN (SELECT * FROM words JOIN company USING (ticker)) USING (log_id)
    WHERE ts IS NOT NULL AND action <> 'web'
)
SELECT action, company_id, count(*) AS lines, last_success,
       max(ts) FILTER (level = 'ERROR') AS last_error,
       last(message ORDER BY ts, log_id) FILTER (level = 'ERROR') AS last_error_message,
       count(*) FILTER (level = 'ERROR' AND (ts > last_success) IS NOT FALSE) AS open_errors
FROM lines GROUP BY action, company_id, last_success
