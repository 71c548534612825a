WITH alerts AS (
    SELECT *, regexp_extract(message, '(?s)^(.*?)retry (\d{1,9}) of (\d{1,9})(?:\D|$)',
                             ['before', 'attempt', 'most']) AS retry
    FROM app_logs WHERE level IN ('WARN', 'ERROR')
)
SELECT log_id, level, if(level = 'WARN', 2, 3) AS level_rank,
       TRY_CAST(retry.attempt AS INTEGER) AS attempt,
       TRY_CAST(retry.most AS INTEGER) AS max_attempts,
       CASE WHEN retry.attempt <> '' THEN length(retry.before) + 1 END::INTEGER AS retry_position,
       len(string_split(message, ';'))::INTEGER AS pieces,
       string_split(message, ';')[1] AS headline
FROM alerts
