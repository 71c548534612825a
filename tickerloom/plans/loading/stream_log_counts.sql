SELECT date_trunc('hour', ts) AS hour_start, action, count(*) AS log_lines,
       count(*) FILTER (level = 'WARN') AS warnings, count(*) FILTER (level = 'ERROR') AS errors
FROM app_logs WHERE ts IS NOT NULL GROUP BY ALL
