WITH nulls AS (
    UNPIVOT (SELECT count(CASE WHEN COLUMNS(*) IS NULL THEN 1 END) AS '\0' FROM financial)
    ON COLUMNS(*) INTO NAME column_name VALUE null_rows
), owners AS (
    UNPIVOT (
        SELECT count(DISTINCT CASE WHEN COLUMNS(*) IS NULL THEN company_id END) AS '\0'
        FROM financial
    )
    ON COLUMNS(*) INTO NAME column_name VALUE companies
)
SELECT column_name, (SELECT count(*) FROM financial) AS total_rows, null_rows,
       null_rows / (SELECT nullif(count(*), 0) FROM financial) AS null_share, companies
FROM nulls JOIN owners USING (column_name)
