WITH objects AS (
    SELECT file_id, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body
    FROM landed_files
    WHERE kind = 'tickers' AND regexp_matches(body, '^\s*\{')
      AND NOT regexp_matches(body, ',\s*\}\s*$')
), mentions AS (
    SELECT file_id, e.id AS position, e.key AS ticker,
           CASE WHEN e.type IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(e.value::VARCHAR AS BIGINT) END AS mapped_id
    FROM objects, json_each(body) e
    QUALIFY bool_and(mapped_id IS NOT NULL) OVER (PARTITION BY file_id)
), mapped AS (
    SELECT * FROM mentions
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY file_id DESC, position DESC) = 1
)
SELECT ticker, mapped_id, file_id, company_id,
       CASE WHEN file_id IS NULL THEN 'unmapped' WHEN company_id IS NULL THEN 'unregistered'
            WHEN mapped_id = company_id THEN 'ok' ELSE 'wrong_id' END AS status
FROM mapped FULL JOIN company USING (ticker)
