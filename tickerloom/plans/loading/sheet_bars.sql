-- One bar per landed sheet, ticker and date.
WITH sheets AS (
    SELECT file_id, regexp_split_to_array(body, '\r?\n') AS lines
    FROM landed_files WHERE kind = 'prices'
), lines AS (
    SELECT file_id, string_split(lines[1], ',') AS headers,
           string_split(unnest(lines[2:]), ',') AS cells
    FROM sheets
), cells AS (
    SELECT file_id, TRY_CAST(cells[1] AS DATE) AS date,
           unnest(headers[2:]) AS header, unnest(cells[2:]) AS cell
    FROM lines
    WHERE regexp_full_match(cells[1], '\d{4}-\d\d-\d\d') AND cells[1] NOT LIKE '0000%'
), numbers AS (
    SELECT file_id, date, split_part(header, '_', 1) AS field,
           substr(header, strpos(header, '_') + 1) AS ticker, TRY_CAST(cell AS DOUBLE) AS value
    FROM cells
    WHERE date IS NOT NULL AND regexp_matches(header, '^(Open|High|Low|Close|Volume)_')
      AND regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
)
SELECT ticker, date, file_id,
       avg(value) FILTER (field = 'Open') AS open,
       avg(value) FILTER (field = 'Close') AS close,
       avg(value) FILTER (field = 'High') AS high,
       avg(value) FILTER (field = 'Low') AS low,
       avg(value) FILTER (field = 'Volume') AS mean_volume,
       TRY_CAST(trunc(mean_volume) AS BIGINT) AS volume
FROM numbers WHERE isfinite(value) GROUP BY ticker, date, file_id
