WITH found AS (
    SELECT log_id, regexp_extract_all(message, ${access_record_pattern}) AS records FROM app_logs
), records AS (
    SELECT log_id, generate_subscripts(records, 1)::INTEGER AS record_no, unnest(records) AS record
    FROM found
)
SELECT log_id, record_no,
       unnest(regexp_extract(record, ${access_record_pattern},
                             ['host', 'user_name', 'time_text', 'request']))
FROM records
