WITH entries AS (
    SELECT *, trim(published_text, ' ') AS typed,
           regexp_full_match(period_text, '\d{4}/(0?[369]|12)') AS is_quarter
    FROM manual_entries
), dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN try_strptime(typed, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
        WHEN regexp_full_match(typed, '\d\d?[-/]\d\d?[-/]\d{4}')
            THEN try_strptime(typed, ['%d/%m/%Y', '%d-%m-%Y'])
        WHEN regexp_full_match(typed, '\d\d?\.\d\d?\.\d\d')
            THEN try_strptime(typed, '%d.%m.%y')
        WHEN regexp_full_match(typed, '(\d\d? [A-Za-z]+|[A-Za-z]+ \d\d?,) \d{4}')
            THEN try_strptime(typed, ['%d %B %Y', '%d %b %Y', '%B %d, %Y', '%b %d, %Y'])
        END::DATE AS day
    FROM entries
)
SELECT entry_id,
       CASE WHEN is_quarter THEN period_text[:4]::INTEGER END AS period_year,
       CASE WHEN is_quarter THEN period_text[6:]::INTEGER END AS period_month,
       TRY_CAST(regexp_extract(replace(amount_text, ',', ''), '-?\d+(\.\d+)?') AS DOUBLE) AS amount,
       CASE WHEN day >= DATE '0001-01-01' THEN day END AS published
FROM dated
