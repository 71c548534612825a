SELECT tag, count(*) AS mentions, count(DISTINCT log_id) AS messages,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT log_id, ts, unnest(regexp_extract_all(message, '(#[\p{L}\p{Nd}_]*)[\s\v]', 1)) AS tag
    FROM app_logs
)
GROUP BY ALL
