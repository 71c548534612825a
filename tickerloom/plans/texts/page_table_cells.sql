WITH tables AS (
    SELECT file_id, regexp_extract_all(
               regexp_extract_all(body, '(?is)<table(?:\s[^>]*)?>(.*?)</table\s*>', 1)[2],
               '(?is)<tr(?:\s[^>]*)?>(.*?)</tr\s*>', 1) AS lines
    FROM landed_files WHERE kind = 'page'
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS row_no,
           regexp_extract_all(unnest(lines), '(?is)<t[hd](?:\s[^>]*)?>.*?</t[hd]\s*>') AS cells
    FROM tables
), cells AS (
    SELECT file_id, row_no, generate_subscripts(cells, 1) AS cell_no, unnest(cells) AS cell
    FROM lines
)
SELECT file_id, row_no::INTEGER AS row_no, cell_no::INTEGER AS cell_no,
       cell ILIKE '<th%' AS is_header,
       cell.regexp_replace('<[^>]*>', '', 'g')
           .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
           .replace('&nbsp;', ' ').replace('&amp;', '&')
           .regexp_replace('[\s\v\xA0]+', ' ', 'g').trim(' ') AS cell_text
FROM cells
