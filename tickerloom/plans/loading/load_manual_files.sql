WITH newest AS (
    SELECT file_id, file_name,
           regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM landed_files
    WHERE kind = 'manual' AND body IS NOT NULL
    QUALIFY file_id = max(file_id) OVER (PARTITION BY file_name)
), lines AS (
    SELECT file_id, file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM newest
), figures AS (
    SELECT *,
           regexp_full_match(line || ';', '(("([^"]|"")*"|[^;"]*);){4}') AS accepted,
           CASE WHEN accepted THEN [
               nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                           ELSE field END, '')
               FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;"]*);', 1)
           ] END AS fields
    FROM lines
    WHERE line <> ''
    QUALIFY line_no > min(line_no)
        FILTER (lower(replace(line, ' ', '')) = 'symbol;period;item;amount')
        OVER (PARTITION BY file_id)
)
SELECT file_id, line_no::INTEGER AS line_no, file_name, accepted,
       fields[1] AS symbol, fields[2] AS period_text, fields[3] AS item,
       TRY_CAST(regexp_extract(replace(fields[4], ',', ''), '-?\d+(\.\d+)?') AS DOUBLE) AS amount
FROM figures
